"""Data-quality operators: repeats, near-miss tickers, orphans and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions import line_total, normal_form, sum0
from holdwise.operators.dimensions import cash_symbols, checked_broadcast
from holdwise.operators.history import first_deliveries
from holdwise.operators.lines import LINE_KEY
from holdwise.schema import CLASS_COLUMNS, POSITIONS_SCHEMA

_POSITION_COLUMNS = [f.name for f in POSITIONS_SCHEMA.fields]


def _all_equal(columns: list[str]):
    """True when every row of a group has the same values (nulls equal to nulls)."""
    row = F.struct(*columns)
    return F.min(row).eqNullSafe(F.max(row))


def repeated_lines(positions: DataFrame) -> DataFrame:
    """Positions delivered more than once: ``export_id, row_ord, copies, identical``."""
    return (
        positions.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), _all_equal(_POSITION_COLUMNS).alias("identical"))
        .where(F.col("copies") > 1)
    )


def repeat_quarantine(positions: DataFrame) -> DataFrame:
    """Every copy at a repeated position beyond the one that stays, one row each."""
    repeated = positions.groupBy(*LINE_KEY).count().where(F.col("count") > 1).select(*LINE_KEY)
    order = Window.partitionBy(*LINE_KEY).orderBy(*[c for c in _POSITION_COLUMNS if c not in LINE_KEY])
    copies = positions.select(*_POSITION_COLUMNS).join(repeated, list(LINE_KEY), "left_semi")
    return copies.withColumn("copy", F.row_number().over(order)).where(F.col("copy") > 1)


def near_miss_cash_symbols(lines: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Tickers that are not cash but normalise to a cash ticker, with their lines and dollars.

    Lines are first reduced to one row per symbol (map-side partial
    aggregation handles a ticker that sits on a large share of the lines),
    then that table meets the small cash list.
    """
    per_symbol = lines.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("lines"), sum0(line_total()).alias("dollars")
    )
    cash = cash_symbols(cash_list)
    forms = checked_broadcast(
        cash.select(normal_form("symbol").alias("normal_form")).distinct()
    )
    exact = checked_broadcast(cash.select("symbol"))
    return (
        per_symbol.join(exact, "symbol", "left_anti")
        .withColumn("normal_form", normal_form("symbol"))
        .join(forms, "normal_form", "left_semi")
        .select("symbol", "normal_form", F.col("lines").cast("bigint"), "dollars")
    )


def export_line_quality(positions: DataFrame, cash_list: DataFrame) -> DataFrame:
    """Per export: rows, distinct lines, repeats and counts of each kind of dirt."""
    per_line = positions.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("symbol", "account", *CLASS_COLUMNS)],
    )
    cash = checked_broadcast(cash_symbols(cash_list))
    flagged = per_line.join(cash, "symbol", "left")
    holding = F.col("symbol").isNotNull()
    no_amount = None
    negative = None
    for c in CLASS_COLUMNS:
        is_null = F.col(c).isNull()
        below = F.coalesce(F.col(c) < 0, F.lit(False))
        no_amount = is_null if no_amount is None else no_amount & is_null
        negative = below if negative is None else negative | below
    return flagged.groupBy("export_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if(~holding).cast("bigint").alias("no_symbol"),
        F.count_if(holding & F.col("account").isNull()).cast("bigint").alias("no_account"),
        F.count_if(holding & no_amount).cast("bigint").alias("no_amount"),
        F.count_if(holding & negative).cast("bigint").alias("negative"),
        F.count_if(holding & F.coalesce(F.col("is_cash"), F.lit(False))).cast("bigint").alias(
            "cash_lines"
        ),
    )


def symbol_description_conflicts(positions: DataFrame) -> DataFrame:
    """Symbols reported with more than one distinct description (rows, repeats included)."""
    pairs = (
        positions.where(F.col("symbol").isNotNull() & F.col("description").isNotNull())
        .groupBy("symbol", "description")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        pairs.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("descriptions"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
        .where(F.col("descriptions") > 1)
    )


def late_exports(exports: DataFrame, threshold_seconds: int = 86_400) -> DataFrame:
    """Exports whose first arrival came more than ``threshold_seconds`` after the snapshot."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("exported_at")) / 1_000_000).cast("bigint")
    return first_deliveries(exports).select(
        "export_id", "household_id", "exported_at", "received_at", delay.alias("delay_seconds")
    ).where(
        F.unix_micros("received_at") - F.unix_micros("exported_at") > threshold_seconds * 1_000_000
    )


def export_redeliveries(exports: DataFrame) -> DataFrame:
    """Export ids delivered more than once, and whether the deliveries are identical."""
    cols = exports.columns
    return (
        exports.groupBy("export_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"), _all_equal(cols).alias("identical"))
        .where(F.col("deliveries") > 1)
    )


def empty_exports(exports: DataFrame, positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Delivered exports with nothing to analyse: ``no_lines`` or ``no_holdings``."""
    # An id delivered twice is judged by the layout of its first delivery.
    delivered = first_deliveries(exports).select("export_id", "layout")
    table_stats = positions.groupBy("export_id").agg(
        F.count_if(F.col("symbol").isNotNull()).alias("holding_rows")
    )
    sheet_data = (
        sheet_rows.where(F.col("row_ord") >= 2).select("export_id").distinct()
        .withColumn("has_data", F.lit(True))
    )
    joined = delivered.join(table_stats, "export_id", "left").join(sheet_data, "export_id", "left")
    is_table = F.col("layout") == "table"
    is_sheet = F.col("layout") == "sheet"
    reason = (
        F.when(is_table & F.col("holding_rows").isNull(), F.lit("no_lines"))
        .when(is_table & (F.col("holding_rows") == 0), F.lit("no_holdings"))
        .when(is_sheet & F.col("has_data").isNull(), F.lit("no_lines"))
    )
    return joined.select("export_id", "layout", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def orphan_lines(exports: DataFrame, positions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Lines and sheet rows whose export id has no delivery of the matching layout."""

    def orphans(table: DataFrame, layout: str, source: str) -> DataFrame:
        known = exports.where(F.col("layout") == layout).select("export_id").distinct()
        return (
            table.groupBy("export_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .join(known, "export_id", "left_anti")
            .select(F.lit(source).alias("source"), "export_id", "rows")
        )

    return orphans(positions, "table", "positions").unionByName(
        orphans(sheet_rows, "sheet", "sheet_rows")
    )
