"""Sinks for micro-batch jobs: a per-batch log and a keyed table built on it.

Both write each micro-batch into its own ``_batch=<id>`` partition with
dynamic partition overwrite. A batch that is retried after a failure or a
restart (Structured Streaming replays the last uncommitted batch with the
same id) therefore replaces its own partition and never adds a second copy,
which together with the query's checkpoint gives exactly-once results.

Reading merges the log: :class:`BatchLog` leaves the merge to the caller (for
example a ``min`` per key over every batch), while :class:`KeyedTable` keeps,
per key, the rows of the latest batch that wrote that key. A periodic
:meth:`BatchLog.compact` rewrites the merged state as a single batch so that
reads stay proportional to the live data rather than to the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class BatchLog:
    """An append-only table with one partition per micro-batch id."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing any earlier attempt of it."""
        (
            rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Every batch's rows, with ``_batch``; empty before the first write."""
        with_batch = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], with_batch)
        return spark.read.schema(with_batch).parquet(self.path)

    def compact(self, merged: DataFrame, batch_id: int, target: str) -> "BatchLog":
        """Write ``merged`` (the log's merged state) as one batch of a new log at ``target``."""
        log = BatchLog(target, self.schema)
        log.write(merged, batch_id)
        return log


class KeyedTable:
    """A table whose rows are replaced key by key (merge on read).

    ``upsert`` writes the new rows of some keys as one batch; ``current``
    returns, for every key, the rows of the latest batch that wrote it. A key
    may own several rows (for example the eight class rows of an export).
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str]):
        self.log = BatchLog(path, schema)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(rows, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        log = self.log.read(spark)
        latest = log.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        return log.join(latest, [*self.keys, BATCH], "left_semi").drop(BATCH)

    def compact(self, spark: SparkSession, target: str) -> "KeyedTable":
        """Write the current rows as a single batch of a new table at ``target``.

        Reads of the compacted table scan only live rows. The batch id is the
        latest one written, so later upserts (with greater ids) still win.
        Switching readers and writers to ``target`` is the caller's step; the
        old log is left in place.
        """
        last = self.log.read(spark).agg(F.max(BATCH)).first()[0]
        compacted = KeyedTable(target, self.log.schema, self.keys)
        if last is not None:
            compacted.upsert(self.current(spark), last)
        return compacted


BUCKET = "_bucket"
# Rows of one bucket that a task writes to one file, about.
FILE_ROWS = 250_000


class BucketedLog:
    """A per-batch log that is also partitioned by a hash bucket of one key column.

    A batch that needs the history of some keys reads only their buckets, so its cost follows the
    keys it touches and not the length of the log. ``buckets`` must stay the same for one path; at
    least as many as the keys of a usual batch keep its reads small.
    """

    def __init__(self, path: str, schema: T.StructType, key: str, buckets: int = 32):
        self.path, self.schema, self.key, self.buckets = path.rstrip("/"), schema, key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, batch_id: int, expected: int = 0) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing any earlier attempt of it.

        With many rows ``expected``, several tasks share a bucket, so none gets more the larger the batch is.
        """
        names = [f.name for f in self.schema.fields]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(BUCKET, self._bucket())
        files = 1 + expected // (self.buckets * FILE_ROWS)
        if files > 1:
            rows = rows.repartition(self.buckets * files, BUCKET, F.pmod(F.xxhash64(*names), F.lit(files)))
        else:
            rows = rows.repartition(BUCKET)
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, BATCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """All rows with their ``_batch``, or those whose key is in ``keys``, a table with that column."""
        stored = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], stored).drop(BUCKET)
        log = spark.read.schema(stored).parquet(self.path)
        if keys is not None:
            touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            log = log.where(F.col(BUCKET).isin(touched)).join(keys.select(self.key).distinct(), self.key, "left_semi")
        return log.drop(BUCKET)
