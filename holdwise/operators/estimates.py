"""Estimates: distinct counts, quantiles, frequent tickers and sampled shares.

All of them are single aggregations with mergeable partial states (sketches
or sums), so the work is spread over the map tasks and only small states are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions import percent_of
from holdwise.operators.allocation import class_items
from holdwise.operators.lines import holding_lines
from holdwise.schema import CLASS_COLUMNS

# Binary logarithm of the entries a distinct-count sketch keeps: it is exact up
# to about that many values and then within a few percent.
DISTINCT_LOG_ENTRIES = 12
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """``keys`` plus an estimate of the distinct values of ``column`` (theta sketch)."""
    sketch = F.theta_sketch_agg(column, log_entries)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("accounts"))


def class_amounts(lines: DataFrame) -> DataFrame:
    """``class_ord, amount`` for every non-null positive class amount of the lines."""
    pairs = F.array(
        *[F.struct(F.lit(i + 1).cast("int").alias("class_ord"), F.col(c).alias("amount"))
          for i, c in enumerate(CLASS_COLUMNS)]
    )
    return lines.select(F.inline(pairs)).where(F.col("amount") > 0)


def line_value_quantiles(
    lines: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``class_ord, q, value``: estimated quantiles of positive amounts per class."""
    amounts = class_amounts(lines)
    est = amounts.groupBy("class_ord").agg(
        F.percentile_approx("amount", list(qs), accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
    return est.select("class_ord", F.inline(pairs)).select(
        "class_ord", F.col("q").cast("double"), F.col("value").cast("decimal(18,2)")
    )


def frequent_values(lines: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` on at least ``min_share`` of the rows, with their exact counts.

    Counting per value is one partial aggregation; the row total is a scalar
    subquery, so no join or driver round trip is involved.
    """
    counts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    n = lines.select(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("lines") >= F.lit(min_share) * n.scalar()).select(
        column, F.col("lines").cast("bigint")
    )


# A line is read for certain when its absolute class amounts reach this many
# dollars, and with proportionally smaller probability below.
CERTAIN_DOLLARS = 20_000


def sampled_lines(positions: DataFrame, certain: float = CERTAIN_DOLLARS, seed: int = 17) -> DataFrame:
    """Holding lines drawn with probability proportional to size, and that ``chance``.

    The draw hashes the line's key at full 64-bit resolution, so copies of a
    line share its fate, reruns draw the same lines, and small lines drop
    out before the de-duplication. The chance depends on the line alone, so
    the estimate behaves alike for any number of lines.
    """
    gross = sum((F.abs(F.coalesce(F.col(c), F.lit(0))).cast("double") for c in CLASS_COLUMNS), F.lit(0.0))
    draw = F.xxhash64("export_id", "row_ord", F.lit(seed)).cast("double") / 2.0**64 + 0.5
    drawn = positions.withColumn("chance", F.least(F.lit(1.0), gross / certain)).where(draw < F.col("chance"))
    return holding_lines(drawn)


def sampled_allocation(positions: DataFrame, certain: float = CERTAIN_DOLLARS, seed: int = 17) -> DataFrame:
    """Pooled class dollars and shares estimated from :func:`sampled_lines`.

    Each sampled amount is divided by its line's chance (Horvitz-Thompson);
    shares are ratios of the scaled sums.
    """
    sample = sampled_lines(positions, certain, seed)
    sums = sample.agg(
        *[F.coalesce(F.sum(F.col(c).cast("double") / F.col("chance")), F.lit(0.0)).alias(c) for c in CLASS_COLUMNS]
    )
    total = None
    for c in CLASS_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    structs = [
        F.struct(
            F.lit(i).cast("int").alias("class_ord"),
            F.lit(label).alias("asset_class"),
            col.cast("double").alias("dollars"),
            percent_of(col, total).alias("percentage"),
        )
        for i, label, col in class_items()
    ]
    return sums.select(F.inline(F.array(*structs)))
