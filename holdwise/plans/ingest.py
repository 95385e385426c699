"""Ingest jobs: spreadsheet exports to typed lines, and settings documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.session import fresh_dir, shared_root
from holdwise.sources import settings, sheets, workbooks
from holdwise.sources.sheet_store import SheetStore
from holdwise.sources.tables import read_settings_docs, read_sheet_rows
from holdwise.streaming.sinks import KeyedTable


class UnreadableInput(RuntimeError):
    """An input table could not be read."""


def _read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    try:
        df = read_sheet_rows(spark, folder)
        df.schema  # resolves the files now, so a bad path fails here
        return df
    except AnalysisException as exc:
        raise UnreadableInput(f"cannot read spreadsheet rows under {folder}: {exc}") from exc


def sheet_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each raw spreadsheet's header is usable, and which classes it carries."""
    return sheets.header_check(_read_sheet_rows(spark, folder))


def unread_sheet_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts that raw sheets lose on import because they are written as text, and what they stand for."""
    return sheets.unread_amounts(_read_sheet_rows(spark, folder))


def ingest_sheets(spark: SparkSession, sheet_rows: DataFrame, out_dir: str) -> DataFrame:
    """Type the sheets of ``sheet_rows`` into the sheet store at ``out_dir``; return its lines.

    Lines and rejected sheets (with the reason) are kept by export: a rerun
    over the same sheets writes a new batch that replaces their earlier
    lines, so nothing is duplicated, and other sheets stay as they were.
    """
    store = SheetStore(out_dir)
    store.write(sheet_rows, store.next_batch(spark))
    return store.lines(spark)


def ingest_workbooks(
    spark: SparkSession, workbook_path: str, exports: DataFrame, out_dir: str
) -> DataFrame:
    """Type delivered ``.xlsx`` workbooks under ``workbook_path`` into the sheet store.

    Each file is matched to its export by its delivered path in the delivery
    log; the grids then go through the same header checks and typing as
    ``sheet_rows``. Files that match no single export are listed in the
    quarantine. An unreadable file fails the job, naming the file.
    """
    shared_root(spark)
    found = workbooks.read_workbooks(spark, workbook_path).checkpoint()
    batch = SheetStore(out_dir).next_batch(spark)
    lines = ingest_sheets(spark, workbooks.workbook_sheet_rows(found, exports), out_dir)
    KeyedTable(f"{out_dir}/quarantine", QUARANTINE, ["file_name"]).upsert(workbooks.unmatched_workbooks(found, exports), batch)
    return lines


QUARANTINE = T.StructType([T.StructField(name, T.StringType()) for name in ("file_name", "reason")])


def workbook_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name, reason`` of the workbooks that the last loads into ``out_dir`` set aside."""
    return KeyedTable(f"{out_dir}/quarantine", QUARANTINE, ["file_name"]).current(spark).where(F.col("reason").isNotNull())


def load_workbook_folder(spark: SparkSession, path: str, exports: DataFrame, out_dir: str) -> DataFrame:
    """Load a tree of ``.xlsx`` workbooks, each in a folder named after its export, into the sheet store.

    Returns ``file_name, export_id, status, lines, dollars`` for each workbook. The status is
    ``unreadable``, ``unlisted`` (no sheet of that id in the delivery log), ``ambiguous`` (several
    workbooks in one export's folder) or that of the header check. Only ``ok`` ones are stored;
    the others go to the quarantine with their path and reason. A workbook that is loaded
    again replaces its lines, and one that has been mended leaves the quarantine.
    """
    shared_root(spark)
    found = workbooks.scan_workbooks(spark, path).checkpoint()
    folder_id = F.regexp_extract("file_name", r"(?:^|/)([0-9]+)/[^/]+$", 1)
    files = found.where(F.col("row_ord").isNull()).select("file_name", "problem", folder_id.try_cast("bigint").alias("export_id"))
    listed = exports.where(F.col("layout") == "sheet").select("export_id").distinct().withColumn("listed", F.lit(True))
    readable = F.count_if(F.col("problem").isNull()).over(Window.partitionBy("export_id"))
    reason = (
        F.when(F.col("problem").isNotNull(), "unreadable").when(F.col("listed").isNull(), "unlisted").when(F.col("readable") > 1, "ambiguous")
    )
    files = files.withColumn("readable", readable).join(listed, "export_id", "left").withColumn("reason", reason).checkpoint()

    usable = files.where(F.col("reason").isNull()).select("file_name", "export_id")
    store = SheetStore(out_dir)
    batch = store.next_batch(spark)
    store.write(found.where(F.col("row_ord").isNotNull()).join(usable, "file_name").select("export_id", "row_ord", "cells"), batch)

    lines = store.lines(spark).join(usable, "export_id", "left_semi").groupBy("export_id")
    lines = lines.agg(F.count_distinct("row_ord").alias("lines"), F.sum("amount").alias("dollars"))
    rejected = store.rejected(spark).select("export_id", F.col("reason").alias("header"))
    checked = F.when(F.col("reason").isNull(), F.coalesce("header", F.when(F.col("listed"), "ok")))
    report = files.join(rejected, "export_id", "left").join(lines, "export_id", "left").select(
        "file_name", "export_id", F.coalesce("reason", checked).alias("status"), "problem",
        F.coalesce(F.when(F.col("reason").isNull(), F.col("lines")), F.lit(0)).alias("lines"),
        F.coalesce(F.when(F.col("reason").isNull(), F.col("dollars")), F.lit(0)).cast("decimal(38,6)").alias("dollars"),
    ).checkpoint()
    why = F.when(F.col("status") != "ok", F.concat_ws(": ", "status", "problem"))
    KeyedTable(f"{out_dir}/quarantine", QUARANTINE, ["file_name"]).upsert(report.select("file_name", why.alias("reason")), batch)
    return report.drop("problem")


def sheet_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed long lines of all usable sheets, written to a fresh sheet store and read back."""
    out_dir = fresh_dir(spark, "sheet_export_ingest")
    return ingest_sheets(spark, _read_sheet_rows(spark, folder), out_dir)


def cash_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cash ticker lists of the configuration documents; invalid ones reported."""
    return settings.load_cash_lists(spark, read_settings_docs(spark, folder))


def nickname_load(spark: SparkSession, folder: str) -> DataFrame:
    """Account labels of the nickname documents; malformed ones warned about."""
    return settings.load_nicknames(spark, read_settings_docs(spark, folder))
