"""Every household's report, kept current while deliveries and holdings lines stream in.

Both tables are read by one streaming query, so one checkpoint covers them and every micro-batch
has one number. Lines may arrive before or long after the delivery record of their export. A batch
is added to logs that are partitioned by hash buckets; then only the households it touches are
looked at, and of these only those whose latest export is new or got new lines get a new report.

A report counts once its household's line in ``shown`` names the batch that wrote it. That line is
written last, so a report is replaced as a whole, and a batch that is repeated after a stop
replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.operators.history import first_deliveries
from holdwise.operators.lines import flag_cash, holding_lines
from holdwise.plans.report import REPORT_COLUMNS, materialized_report
from holdwise.schema import DOLLARS, EXPORTS_SCHEMA, POSITIONS_SCHEMA
from holdwise.session import fresh_dir
from holdwise.sources.tables import read_cash_list, read_nicknames
from holdwise.streaming.jobs import run_to_end, stream_table
from holdwise.streaming.sinks import BATCH, BucketedLog

_SHOWN = T.StructType().add("household_id", "long").add("export_id", "long")
_CLAIMS = T.StructType([*_SHOWN.fields]).add("exported_at", "timestamp").add("owned", "boolean")
_REPORT = T.StructType([
    *_SHOWN.fields,
    *[T.StructField(c, kind) for c, kind in zip(REPORT_COLUMNS, (
        T.IntegerType(), T.StringType(), T.IntegerType(), T.StringType(), T.StringType(), DOLLARS, T.DoubleType(), T.LongType(), T.BooleanType(),
    ), strict=True)],
])


class LiveReports:
    """Reports and progress under ``location``; a further object on the same location carries on."""

    def __init__(self, spark: SparkSession, location: str, cash_list: DataFrame, nicknames: DataFrame):
        self.spark, self.location, self.cash_list, self.nicknames = spark, location.rstrip("/"), cash_list, nicknames
        log = lambda name, schema, key: BucketedLog(f"{self.location}/{name}", schema, key)
        self.deliveries = log("deliveries", EXPORTS_SCHEMA, "export_id")
        self.lines = log("lines", POSITIONS_SCHEMA, "export_id")
        # Which exports a household has; an export whose first delivery names another one is disowned.
        self.claims = log("claims", _CLAIMS, "household_id")
        self.reports = log("reports", _REPORT, "household_id")
        self.shown = log("shown", _SHOWN, "household_id")

    def run(self, exports: DataFrame, positions: DataFrame) -> None:
        """Take in what the two streams hold now and bring the reports up to date."""
        both = exports.select(F.struct(*exports.columns).alias("delivery")).unionByName(
            positions.where(F.col("symbol").isNotNull()).select(F.struct(*positions.columns).alias("line")), allowMissingColumns=True
        )
        run_to_end(both, self.add, f"{self.location}/checkpoint")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """One batch of delivery records and lines."""
        rows.persist()
        try:
            arrived = rows.where(F.col("delivery").isNotNull()).select("delivery.*")
            lines = holding_lines(rows.where(F.col("line").isNotNull()).select("line.*"))
            self.deliveries.write(arrived, batch_id)
            self.lines.write(lines, batch_id, expected=rows.count())

            new = arrived.select("export_id").distinct().withColumn("delivered", F.lit(True))
            exports = lines.select("export_id").distinct().join(new, "export_id", "full_outer").checkpoint()
            known = self.deliveries.read(self.spark, exports).drop(BATCH)
            owners = first_deliveries(known).select("export_id", F.col("household_id").alias("owner"), F.col("exported_at").alias("taken_at"))
            claims = (
                known.join(exports, "export_id").select("household_id", "export_id", "delivered").distinct().join(owners, "export_id")
                .select("household_id", "export_id", F.col("taken_at").alias("exported_at"), (F.col("household_id") == F.col("owner")).alias("owned"), "delivered")
            ).checkpoint()
            self.claims.write(claims.where("delivered"), batch_id)

            latest = self._latest(claims.select("household_id").distinct())
            # An older export changes nothing, unless it was taken from the household.
            touched = claims.groupBy("household_id").agg(F.collect_set("export_id").alias("exports"), F.bool_or(~F.col("owned")).alias("lost"))
            stale = touched.join(latest, "household_id", "left").where(F.col("lost") | F.array_contains("exports", F.col("export_id")))
            stale = stale.select("household_id", "export_id").checkpoint()
            if stale.isEmpty():
                return
            lines = self.lines.read(self.spark, stale.where(F.col("export_id").isNotNull())).drop(BATCH)
            flagged = flag_cash(holding_lines(lines).join(stale, "export_id"), self.cash_list)
            with materialized_report(flagged, self.nicknames, ["household_id", "export_id"]) as report:
                self.reports.write(report, batch_id)
            self.shown.write(stale, batch_id)
        finally:
            rows.unpersist()

    def _latest(self, households: DataFrame) -> DataFrame:
        """``household_id, export_id``: the export taken last (ties: greater id) of each household."""
        claims = self.claims.read(self.spark, households)
        now = claims.groupBy("household_id", "export_id").agg(F.max_by(F.struct("exported_at", "owned"), BATCH).alias("now"))
        best = F.max(F.struct("now.exported_at", "export_id")).alias("best")
        return now.where("now.owned").groupBy("household_id").agg(best).select("household_id", "best.export_id")

    def current(self) -> DataFrame:
        """All households' reports as of the last finished batch."""
        shown = self.shown.read(self.spark).groupBy("household_id").agg(F.max(BATCH).alias(BATCH))
        return self.reports.read(self.spark).join(shown, ["household_id", BATCH], "left_semi").drop(BATCH)


def live_household_report(spark: SparkSession, folder: str, location: str | None = None, max_files: int | None = None) -> DataFrame:
    """The full report of each household's latest export, from the streamed deliveries and lines.

    ``location`` keeps reports and progress: a further call there takes only what is new.
    ``max_files`` bounds the files of each table in a micro-batch.
    """
    reports = LiveReports(spark, location or fresh_dir(spark, "live_household_report"), read_cash_list(spark, folder), read_nicknames(spark, folder))
    exports = stream_table(spark, folder, "exports", EXPORTS_SCHEMA, max_files)
    reports.run(exports, stream_table(spark, folder, "positions", POSITIONS_SCHEMA, max_files))
    return reports.current()
