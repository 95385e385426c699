"""Typed sheet lines and rejected sheets, kept in keyed tables by export.

Both the batch ingest and the streaming ingest write here. A write covers
some sheets; for each of them it replaces the earlier version of its lines
and of its verdict, so re-ingesting a sheet never duplicates its lines and a
sheet that became usable (its header arrived later) loses its rejection.
Each write is one batch partition, so a run writes as many files as it has
tasks, whatever the spread of arrival dates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.schema import SHEET_AMOUNT
from holdwise.sources import sheets
from holdwise.streaming.sinks import BATCH, KeyedTable

SHEET_LINES = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("class_ord", T.IntegerType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("amount", SHEET_AMOUNT),
    ]
)
VERDICTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("data_rows", T.LongType()),
    ]
)


class SheetStore:
    """Lines and verdicts of ingested sheets under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.lines_table = KeyedTable(f"{out_dir}/lines", SHEET_LINES, ["export_id"])
        self.verdicts_table = KeyedTable(f"{out_dir}/rejected", VERDICTS, ["export_id"])

    def next_batch(self, spark: SparkSession) -> int:
        """One more than the latest batch written, 0 for an empty store."""
        last = self.verdicts_table.log.read(spark).agg(F.max(BATCH)).first()[0]
        return 0 if last is None else last + 1

    def write(self, sheet_rows: DataFrame, batch_id: int) -> None:
        """Type the complete sheets in ``sheet_rows`` and store them as batch ``batch_id``.

        ``sheet_rows`` must hold every row of each sheet it touches. A null
        reason marks a usable sheet, so a rejection written before its
        header arrived is withdrawn.
        """
        headers = sheets.sheet_headers(sheet_rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.lines_table.upsert(sheets.sheet_lines(sheet_rows, headers), batch_id)
            verdicts = headers.select(
                "export_id",
                F.when(F.col("status") != "ok", F.col("status")).alias("reason"),
                "classes",
                "data_rows",
            )
            self.verdicts_table.upsert(verdicts, batch_id)
        finally:
            headers.unpersist()

    def lines(self, spark: SparkSession) -> DataFrame:
        """Lines of each sheet's latest batch.

        Every written sheet has a verdict, also one without lines, so the
        verdicts tell which batch counts: a sheet that comes back rejected or
        empty loses its earlier lines.
        """
        latest = self.verdicts_table.log.read(spark).groupBy("export_id").agg(F.max(BATCH).alias(BATCH))
        return self.lines_table.log.read(spark).join(latest, ["export_id", BATCH], "left_semi").drop(BATCH)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Sheets currently rejected, with the reason."""
        return self.verdicts_table.current(spark).where(F.col("reason").isNotNull())
