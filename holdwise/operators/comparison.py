"""Exports and households compared with each other: what became of a delivery, copies, peers.

All three take *usable* exports, those of which any line has an amount (see
:mod:`holdwise.operators.book`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions import percent_of
from holdwise.operators.dimensions import checked_broadcast
from holdwise.operators.history import with_previous, with_running_max
from holdwise.schema import CATEGORY_LABELS


def delivery_outcomes(deliveries: DataFrame, usable: DataFrame, headers: DataFrame) -> DataFrame:
    """What became of each of ``deliveries`` (one row per export), and when its figures were in use.

    ``usable`` are those with an amount and ``headers`` holds each sheet's header ``status``. At any
    time a household rests on its newest usable export received by then, so an export is in use from
    its arrival until the first newer one arrives, and never if one was there already.
    """
    # Newest first, so that the arrivals of newer exports are those of the rows before.
    newest_first = usable.select(
        "household_id", "export_id", (-F.unix_micros("exported_at")).alias("age"), (-F.col("export_id")).alias("id_order"),
        (-F.unix_micros("received_at")).alias("arrival"),
    )
    day = F.floor(F.col("age") / 86_400_000_000)
    order = ["age", "id_order"]
    earliest = with_running_max(newest_first, ["household_id"], order, "arrival", day)
    newer = with_previous(earliest, ["household_id"], order, ["arrival"], day).select(
        "export_id", F.lit(True).alias("usable"), F.timestamp_micros(-F.col("previous_arrival")).alias("newer_at")
    )
    bad = headers.where(F.col("status") != "ok").select("export_id", F.lit("sheet").alias("layout"), F.lit(True).alias("bad_header"))
    outcome = (
        F.when(F.col("usable").isNull(), F.when(F.col("bad_header"), "bad_header").otherwise("no_amounts"))
        .when(F.col("newer_at").isNull(), "current")
        .when(F.col("newer_at") <= F.col("received_at"), "outdated")
        .otherwise("replaced")
    )
    judged = deliveries.join(newer, "export_id", "left").join(bad, ["export_id", "layout"], "left").withColumn("outcome", outcome)
    return judged.select(
        "export_id", "household_id", "exported_at", "received_at", "outcome",
        F.when(F.col("outcome").isin("replaced", "current"), F.col("received_at")).alias("used_from"),
        F.when(F.col("outcome") == "replaced", F.col("newer_at")).alias("used_until"),
    )


def copied_exports(usable: DataFrame, holdings: DataFrame) -> DataFrame:
    """Exports that carry the same holdings as another one, under whatever id, household or layout.

    ``holdings`` are dollars per account key, symbol and class (:func:`~holdwise.operators.book.export_holdings`);
    those in another layout than the export's first delivery don't count. They are reduced to two
    64-bit sums per export before exports meet, so neither a large export nor a holding that
    many of them share is gathered anywhere.
    """
    mark = lambda salt: F.sum(
        F.xxhash64(F.lit(salt), F.col("account_key").isNull(), "account_key", "symbol", "asset_class", "dollars").cast("decimal(20,0)")
    ).cast("decimal(38,0)")
    content = ["mark_a", "mark_b", "holdings"]
    contents = holdings.where(F.col("dollars") != 0).groupBy("export_id", "layout").agg(mark(0).alias("mark_a"), mark(1).alias("mark_b"), F.count("*").alias("holdings"))
    named = usable.select("export_id", "layout", "household_id", "received_at").join(contents, ["export_id", "layout"]).checkpoint()
    first = F.min(F.struct("received_at", (-F.col("export_id")).alias("id_order"))).alias("first")
    groups = named.groupBy(*content).agg(first, F.count("*").alias("copies")).where(F.col("copies") > 1)
    households = named.select(*content, "household_id").distinct().groupBy(*content).agg(F.count("*").alias("households"))
    groups = groups.join(households, content).checkpoint()
    return named.join(checked_broadcast(groups), content).select(
        "export_id", "household_id", (-F.col("first.id_order")).alias("original_id"), "copies", "households"
    )


def peer_comparison(categories: DataFrame) -> DataFrame:
    """Each household's mix next to that of all households of its size, from its dollars per category.

    Households are of one size if their totals have equally many digits; totals below 1 are left
    out. Shares have two decimals, so a band's are few, and one count per share gives medians and
    ranks without ordering households.
    """
    total = sum((F.col(c) for c in CATEGORY_LABELS), F.lit(0)).cast("decimal(34,6)")
    digits = F.length(F.floor("total").cast("string"))
    shares = [
        # Adding 0 turns a negative zero into a plain one.
        F.struct(F.lit(i + 1).alias("category_ord"), F.lit(c).alias("category"), (percent_of(c, "total") + F.lit(0.0)).alias("percentage"))
        for i, c in enumerate(CATEGORY_LABELS)
    ]
    mixes = categories.withColumn("total", total).where(F.col("total") >= 1).select(
        "household_id", F.rpad(F.lit("1"), digits, F.lit("0")).cast("bigint").alias("size_band"), F.inline(F.array(*shares))
    )
    band = ["size_band", "category_ord"]
    counts = mixes.groupBy(*band, "percentage").agg(F.count("*").alias("n"))
    whole, below = Window.partitionBy(*band), Window.partitionBy(*band).orderBy("percentage").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("peers", F.sum("n").over(whole)).withColumn("lower", F.coalesce(F.sum("n").over(below), F.lit(0)))
    # Places count from 0; with an odd number of peers both middle places are the same.
    at = lambda place: F.max(F.when((F.col("lower") <= place) & (place < F.col("lower") + F.col("n")), F.col("percentage"))).over(whole)
    median = (at(F.floor((F.col("peers") - 1) / 2)) + at(F.floor(F.col("peers") / 2))) / 2
    ranked = ranked.select(*band, "percentage", "peers", median.alias("median"), "lower")
    return mixes.join(ranked, [*band, "percentage"]).select(
        "household_id", "size_band", "category_ord", "category", "percentage", "peers", "median", "lower"
    )
