"""Jobs over the current book of all households and its past, from sheets and tables alike."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import book, comparison
from holdwise.operators.history import first_deliveries
from holdwise.plans.common import deliveries_of
from holdwise.session import fresh_dir, shared_root
from holdwise.sources.sheets import header_check
from holdwise.sources.tables import read_cash_list, read_positions, read_sheet_rows

TARGET_MIX = {"Stock": 80, "Bonds or CDs": 20, "Other": 0}


def usable_of(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's usable exports, one row each with the values of its first delivery."""
    return book.usable_exports(deliveries_of(spark, folder), read_positions(spark, folder), read_sheet_rows(spark, folder))


def amounts_of(spark: SparkSession, folder: str, exports: DataFrame) -> DataFrame:
    """Every amount in the lines of ``exports`` (export_id, layout)."""
    return book.export_amounts(exports, read_positions(spark, folder), read_sheet_rows(spark, folder))


def household_book(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The holdings of every household in its latest usable export, written as a table.

    The table goes to ``out_dir/book``; households that have exports but no usable one are listed
    in ``out_dir/without_book``. Neither may exist before.
    """
    out_dir = out_dir or fresh_dir(spark, "household_book")
    shared_root(spark)
    latest = book.latest_usable(usable_of(spark, folder)).checkpoint()
    rows = book.household_book(latest, amounts_of(spark, folder, latest), read_cash_list(spark, folder))
    rows.write.parquet(f"{out_dir}/book")
    households = deliveries_of(spark, folder).select("household_id").distinct()
    households.join(latest, "household_id", "left_anti").write.parquet(f"{out_dir}/without_book")
    return spark.read.parquet(f"{out_dir}/book")


def rebalance_plan(spark: SparkSession, folder: str, targets: Mapping[str, int] = TARGET_MIX) -> DataFrame:
    """Dollars every household has to move to reach the ``targets``, uninvested cash aside."""
    return book.rebalance(household_book(spark, folder), targets)


def monthly_book_value(spark: SparkSession, folder: str) -> DataFrame:
    """The money of all households by month and asset class, each with its latest export up to then."""
    shared_root(spark)
    return book.monthly_value(usable_of(spark, folder), lambda exports: amounts_of(spark, folder, exports))


def late_file_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end values that were reported from an outdated export, as a newer file came late."""
    shared_root(spark)
    outdated = book.outdated_cutoffs(usable_of(spark, folder)).checkpoint()
    reported = outdated.select(F.col("reported_export_id").alias("export_id"), F.col("reported_layout").alias("layout"))
    exports = outdated.select("export_id", "layout").unionByName(reported.where(F.col("export_id").isNotNull())).distinct()
    return book.restatements(outdated, amounts_of(spark, folder, exports))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's mix, uninvested cash aside, next to that of households with about as much money."""
    return comparison.peer_comparison(book.category_dollars(household_book(spark, folder)).checkpoint())


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and when each delivered export was the one that its household's figures rested on."""
    shared_root(spark)
    return comparison.delivery_outcomes(deliveries_of(spark, folder), usable_of(spark, folder).checkpoint(), header_check(read_sheet_rows(spark, folder)))


def copied_exports(exports: DataFrame, positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Exports with the same holdings as another one, such as files uploaded twice or for the wrong household."""
    shared_root(exports.sparkSession)
    usable = book.usable_exports(first_deliveries(exports), positions, sheet_rows).checkpoint()
    return comparison.copied_exports(usable, book.export_holdings(positions, sheet_rows))
