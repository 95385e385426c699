"""Readers for the holdings tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.schema import (
    CASH_LIST_SCHEMA,
    EXPORTS_SCHEMA,
    NICKNAMES_SCHEMA,
    POSITIONS_SCHEMA,
    SETTINGS_DOCS_SCHEMA,
    SHEET_ROWS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    # Select and cast to the documented schema: a scan then reads only the
    # columns a query uses, and types are the same whatever wrote the file.
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of tabular exports: ids, identity columns and eight class amounts."""
    return _read(spark, folder, "positions", POSITIONS_SCHEMA)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery log: one row per delivered export file."""
    return _read(spark, folder, "exports", EXPORTS_SCHEMA)


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spreadsheet grids: one row per sheet row, cells as text."""
    return _read(spark, folder, "sheet_rows", SHEET_ROWS_SCHEMA)


def read_cash_list(spark: SparkSession, folder: str) -> DataFrame:
    """The configured cash tickers."""
    return _read(spark, folder, "cash_list", CASH_LIST_SCHEMA)


def read_nicknames(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels keyed by raw account id."""
    return _read(spark, folder, "nicknames", NICKNAMES_SCHEMA)


def read_settings_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON settings documents (cash lists and nickname maps)."""
    return _read(spark, folder, "settings_docs", SETTINGS_DOCS_SCHEMA)
