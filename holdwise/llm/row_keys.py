"""Keys that tell rows apart even where they share a doc_id or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.operators.dimensions import checked_broadcast

ROW_KEY = "row_key"
# Keys from here on are given out; a row whose own id lies there gets a new one.
_GIVEN = (1 << 63) - (1 << 50)


def packed(documents: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that their names can't clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def unpacked(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`packed` put together, as they were."""
    return documents.select([F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns])


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` with a unique integer ``row_key``, the same however often the result is read.

    The key is the doc_id (an integer). Where rows share one, the first in order of their texts'
    fingerprints has it; the others, and rows without an id, get keys above those of all ids.
    A column named row_place is not allowed.
    """
    names, own = documents.columns, F.col("doc_id").cast("long")
    counts = documents.groupBy(own.alias("shared_id")).count()
    shared = counts.filter("count > 1 or shared_id is null or shared_id >= " + str(_GIVEN)).select("shared_id").checkpoint()
    if shared.isEmpty():
        return documents.withColumn(ROW_KEY, own)

    few = checked_broadcast(shared)
    # Only these rows are stored, so that each keeps its place when it is read again.
    rows = documents.join(few, own.eqNullSafe(F.col("shared_id")), "left_semi")
    rows = rows.withColumn("row_place", F.monotonically_increasing_id()).checkpoint()
    slim = rows.select(own.alias("id"), F.xxhash64("text").alias("content"), "row_place")
    firsts = slim.filter(F.col("id") < _GIVEN).groupBy("id").agg(F.min(F.struct("content", "row_place")).alias("first"))
    firsts = firsts.select(F.col("first.row_place").alias("row_place"), F.col("id").alias(ROW_KEY)).checkpoint()
    later = slim.join(checked_broadcast(firsts), "row_place", "left_anti").orderBy("id", "content", "row_place")
    later = later.select("row_place", (F.monotonically_increasing_id() + _GIVEN).alias(ROW_KEY))
    keys = firsts.unionByName(later).checkpoint()
    others = documents.join(few, own.eqNullSafe(F.col("shared_id")), "left_anti").withColumn(ROW_KEY, own)
    return others.unionByName(rows.join(checked_broadcast(keys), "row_place").select(*names, ROW_KEY))
