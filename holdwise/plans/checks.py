"""Data-quality jobs over the delivery log, the positions and the sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators import estimates as est
from holdwise.operators import quality as qc
from holdwise.plans.common import lines_of
from holdwise.session import fresh_dir
from holdwise.sources.tables import read_cash_list, read_exports, read_positions, read_sheet_rows


def repeated_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Positions delivered more than once at one sheet position.

    The extra copies are first written to a quarantine side table (a fresh
    folder unless ``quarantine_path`` is given).
    """
    quarantine_repeats(spark, folder, quarantine_path or f"{fresh_dir(spark, 'repeat_quarantine')}/rows")
    return qc.repeated_lines(read_positions(spark, folder))


def quarantine_repeats(spark: SparkSession, folder: str, out_path: str) -> str:
    """Write every extra copy of a repeated position to a new ``out_path``."""
    qc.repeat_quarantine(read_positions(spark, folder)).write.mode("errorifexists").parquet(out_path)
    return out_path


def near_miss_cash_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers that look like a cash ticker but are not on the list."""
    return qc.near_miss_cash_symbols(lines_of(spark, folder), read_cash_list(spark, folder))


def export_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-export counts of repeats, missing symbols, accounts and amounts."""
    return qc.export_line_quality(read_positions(spark, folder), read_cash_list(spark, folder))


def symbol_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols reported with more than one description."""
    return qc.symbol_description_conflicts(read_positions(spark, folder))


def late_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that arrived more than a day after their snapshot."""
    return qc.late_exports(read_exports(spark, folder))


def export_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Export files delivered more than once."""
    return qc.export_redeliveries(read_exports(spark, folder))


def empty_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered exports that carry no holdings."""
    return qc.empty_exports(
        read_exports(spark, folder), read_positions(spark, folder), read_sheet_rows(spark, folder)
    )


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sheet rows with no delivered export of the matching layout."""
    return qc.orphan_lines(
        read_exports(spark, folder), read_positions(spark, folder), read_sheet_rows(spark, folder)
    )


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of positive amounts per class."""
    return est.line_value_quantiles(lines_of(spark, folder))


def approx_frequent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols on at least one percent of the holding lines."""
    return est.frequent_values(lines_of(spark, folder), "symbol", 0.01)


def sampled_allocation_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled class shares estimated from a sample of the holding lines."""
    return est.sampled_allocation(read_positions(spark, folder))
