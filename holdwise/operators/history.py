"""Export-over-time operators: the delivery log, latest snapshots and histories.

A redelivered file counts once. Its values are those of its first delivery
(earliest ``received_at``), which is also what a stream that drops
redeliveries keeps.

The "previous export of a household" is found without a window over the
whole household, because one household may hold a large share of all
exports: see :func:`with_previous`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_deliveries(exports: DataFrame) -> DataFrame:
    """One row per ``export_id`` with the values of its earliest delivery.

    Deliveries received at the same moment are told apart by the least
    ``exported_at``, then household, layout and file name.
    """
    first = F.min(
        F.struct("received_at", "exported_at", "household_id", "layout", "file_name")
    ).alias("d")
    return exports.groupBy("export_id").agg(first).select(
        "export_id",
        "d.household_id",
        "d.file_name",
        "d.layout",
        "d.exported_at",
        "d.received_at",
    )


def latest_exports(deliveries: DataFrame) -> DataFrame:
    """Per household the export with the greatest ``exported_at`` (ties: greater id).

    ``deliveries`` is :func:`first_deliveries`. Both aggregates are partial
    (map-side), so a household with a large share of the exports is reduced
    on every map task before it is shuffled.
    """
    best = F.max(F.struct("exported_at", "export_id", "received_at")).alias("b")
    return deliveries.groupBy("household_id").agg(
        best, F.count(F.lit(1)).alias("exports_seen")
    ).select(
        "household_id",
        "b.export_id",
        "b.exported_at",
        "b.received_at",
        F.col("exports_seen").cast("bigint"),
    )


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + v`` for each value: v of the row before, within ``group`` by ``order``.

    Equal to ``lag(v).over(partitionBy(group).orderBy(order))``, but skew-safe.
    ``bucket`` must be monotone in ``order`` (for example the date of a
    timestamp that leads ``order``). Rows are ordered within each
    ``(group, bucket)``; the first row of a bucket takes the last row of the
    group's preceding non-empty bucket, found from a table with one row per
    ``(group, bucket)`` whose per-group windows are as long as the number of
    buckets. A group therefore never lands in a single task, however large.
    """
    group, order, values = list(group), list(order), list(values)
    b = "_bucket"
    d = df.withColumn(b, bucket)
    w = Window.partitionBy(*group, b).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    last = (
        df.withColumn(b, bucket)
        .groupBy(*group, b)
        .agg(F.max(F.struct(*dict.fromkeys([*order, *values]))).alias("_last"))
    )
    wb = Window.partitionBy(*group).orderBy(b)
    carry = last.select(*group, b, F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, [*group, b], "left")
    for v in values:
        d = d.withColumn(
            prefix + v,
            F.when(F.col("_rn") == 1, F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)),
        )
    return d.drop(b, "_rn", "_carry")


def with_running_max(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """``df`` with ``value`` replaced by its greatest so far, within ``group`` by ``order``.

    Skew-safe in the way of :func:`with_previous`, with the same demands on ``bucket``.
    """
    group, b = list(group), "_bucket"
    d = df.withColumn(b, bucket)
    earlier = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*group, b).agg(F.max(value).alias("_most")).withColumn("_most", F.max("_most").over(earlier))
    within = F.max(value).over(Window.partitionBy(*group, b).orderBy(*order))
    d = d.withColumn(value, within).join(carry, [*group, b], "left")
    return d.withColumn(value, F.greatest(value, "_most")).drop(b, "_most")


def export_sequence(
    deliveries: DataFrame, per_export: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Taking-part exports with the values of their household's previous one.

    ``per_export`` holds one row per export with holding lines (``export_id``
    plus ``values``); exports without such a row do not take part. The
    previous export is the one before by ``exported_at``, ties by id.
    """
    joined = deliveries.select("export_id", "household_id", "exported_at").join(
        per_export, "export_id"
    )
    return with_previous(
        joined,
        ["household_id"],
        ["exported_at", "export_id"],
        ["export_id", *values],
        F.to_date("exported_at"),
    )


def export_neighbours(deliveries: DataFrame, taking_part: DataFrame) -> DataFrame:
    """Taking-part exports (``export_id``) with the ids of their household's previous and next one, and when that was taken."""
    sequence = export_sequence(deliveries, taking_part, [])
    following = sequence.where(F.col("previous_export_id").isNotNull()).select(
        F.col("previous_export_id").alias("export_id"), F.col("export_id").alias("next_export_id"), F.col("exported_at").alias("next_exported_at")
    )
    return sequence.join(following, "export_id", "left")


def with_unbroken(held: DataFrame, item: Sequence[str], value: str) -> DataFrame:
    """What a household holds in each export, with whether it also did in the exports before and after.

    ``held`` has one row per export and ``item`` (columns that name what is held, the household among
    them) and the columns of :func:`export_neighbours`. Adds ``held_before``, ``held_after`` and
    ``previous_`` + ``value``. An item has at most one short row per export, so its rows are ordered
    by a plain window, and they move only once.
    """
    order = Window.partitionBy(*item).orderBy("exported_at", "export_id")
    same = lambda a, b: F.coalesce(a == F.col(b), F.lit(False))
    return held.withColumns({
        "held_before": same(F.lag("export_id").over(order), "previous_export_id"),
        "held_after": same(F.lead("export_id").over(order), "next_export_id"),
        f"previous_{value}": F.lag(value).over(order),
    }).withColumn(f"previous_{value}", F.when(F.col("held_before"), F.col(f"previous_{value}")))
