"""Inputs shared by the jobs: cleaned holding lines and the cash flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators.history import first_deliveries, latest_exports
from holdwise.operators.lines import flag_cash, holding_lines
from holdwise.operators.dimensions import cash_symbols, checked_broadcast
from holdwise.sources.tables import read_cash_list, read_exports, read_nicknames, read_positions


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines of the positions table in ``folder``."""
    positions = read_positions(spark, folder)
    # Parquet files know their number of rows, so counting reads no column.
    return holding_lines(positions, positions.count())


def filled_exports_of(spark: SparkSession, folder: str) -> DataFrame:
    """``export_id`` of every export with holding lines; copies of a line don't matter, so none are looked for."""
    return read_positions(spark, folder).where(F.col("symbol").isNotNull()).select("export_id").distinct()


def flagged_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines with ``is_cash`` from the folder's cash list."""
    return flag_cash(lines_of(spark, folder), read_cash_list(spark, folder))


def deliveries_of(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered export id (first delivery's values)."""
    return first_deliveries(read_exports(spark, folder))


def latest_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each household's latest export."""
    return latest_exports(deliveries_of(spark, folder))


def latest_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines of each household's latest export, with ``household_id`` added.

    Lines of other exports are dropped before the de-duplication and never shuffled.
    """
    # One row per household: broadcast when proven small, so a very large
    # latest export is never gathered by a shuffle join on its id.
    latest = checked_broadcast(latest_of(spark, folder).select("household_id", "export_id"))
    return holding_lines(read_positions(spark, folder).join(latest, "export_id"))


def labelled_accounts(spark: SparkSession, folder: str) -> list[str]:
    """The raw account ids that have a nickname, as the scope that a report run stores with its rows."""
    rows = read_nicknames(spark, folder).select("account").where(F.col("account").isNotNull()).distinct().collect()
    return sorted(r["account"] for r in rows)


def cash_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holding lines on the folder's cash list, flagged ``is_cash``.

    Copies of a line have one symbol, so the others are dropped before the
    de-duplication and never shuffled.
    """
    cash = checked_broadcast(cash_symbols(read_cash_list(spark, folder)))
    return holding_lines(read_positions(spark, folder).join(cash, "symbol"))
