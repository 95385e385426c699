"""Chat logs to training text, after collapsing cumulative snapshots.

Chat services log a conversation again after each exchange, so a log holds every prefix of it.
A turn's fingerprint covers its number, role and text; the running sum of fingerprints names the
conversation up to that turn. A logged conversation whose total is the running sum of a longer
one is a snapshot of it, and an anti-join drops it. Sums are associative, so totals are combined
before the shuffle, and running sums are taken in blocks of turns: no task needs to hold a whole
conversation, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.session import shared_root

BLOCK_TURNS = 256
_SUM = "decimal(38,0)"


def _clean(conversations: DataFrame) -> DataFrame:
    """The four columns with nulls replaced."""
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _fingerprints(turns: DataFrame) -> DataFrame:
    """Sum of fingerprints per conversation and turn number, as two independent halves.

    Repeated rows count once. Texts are reduced to fingerprints before any row is exchanged.
    """
    marks = turns.select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64("turn", "role", "text", F.lit(1)).alias("b"))
    total = lambda name: F.sum(F.col(name).cast(_SUM)).cast(_SUM).alias(name)
    return marks.distinct().groupBy("conv_id", "turn").agg(total("a"), total("b"))


def maximal_conversations(marks: DataFrame) -> DataFrame:
    """Ids of conversations that are neither a proper prefix nor a later copy of another.

    ``marks`` has the fingerprints a and b of each turn number.
    """
    marks = marks.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    blocks = marks.groupBy("conv_id", "block").agg(F.sum("a").alias("block_a"), F.sum("b").alias("block_b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    blocks = blocks.select("conv_id", "block", before("block_a").alias("before_a"), before("block_b").alias("before_b"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn")
    running = marks.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "turn",
        (F.sum("a").over(inside) + F.col("before_a")).cast(_SUM).alias("a"),
        (F.sum("b").over(inside) + F.col("before_b")).cast(_SUM).alias("b"),
    )
    whole = marks.groupBy("conv_id").agg(
        F.max("turn").alias("turn"), F.sum("a").cast(_SUM).alias("a"), F.sum("b").cast(_SUM).alias("b")
    )
    # Equal conversations: the smallest id stays. Then drop those that a longer one passes through.
    whole = whole.groupBy("turn", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    last = whole.select("conv_id", F.col("turn").alias("last"))
    passed = running.join(last, "conv_id").filter(F.col("turn") < F.col("last")).select("turn", "a", "b").distinct()
    return whole.join(passed, ["turn", "a", "b"], "left_anti").select("conv_id")


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between start and end marks; marks inside a text are broken up, so none can be forged."""
    safe = F.replace(F.replace(text, F.lit("<|im_"), F.lit("<| im_")), F.lit("|>"), F.lit("| >"))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), safe, F.lit("<|im_end|>\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Training text of every maximal conversation.

    Returns conv_id, part, n_turns and text; parts cover 256 turn numbers each, in order, and
    nearly all conversations have one. Rows without conv_id belong to no conversation and are
    left out; a null turn comes first, a null role is the user's, a null text is empty; repeated
    rows count once; different rows of one turn number are rendered in order of role and text. An
    empty table gives an empty result.
    """
    part = F.floor(F.col("turn") / BLOCK_TURNS).alias("part")
    turns = _clean(conversations)
    marks = _fingerprints(turns).checkpoint()
    # Parts are chosen by their own keys, so that texts move once, straight to where they are rendered.
    parts = marks.select("conv_id", part).distinct().join(maximal_conversations(marks), "conv_id", "left_semi")
    kept = turns.select("*", part).join(parts, ["conv_id", "part"], "left_semi")
    return (
        kept.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .select(
            "conv_id", "part", F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: chat_markup(t["role"], t["text"])), "").alias("text"),
        )
    )


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of the maximal conversations of ``conversations``."""
    shared_root(spark)
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
