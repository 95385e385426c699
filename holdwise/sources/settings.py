"""Settings documents: cash ticker lists and nickname maps, parsed on the executors.

Bodies are parsed with Spark's VARIANT functions, so no document is brought
to the driver: ``try_parse_json`` gives null for malformed text (truncation,
trailing commas, an empty body), and ``schema_of_variant`` tells a string
from a number, a list or a null.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# With this setting a name repeated within one JSON object keeps its last value.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def _is_object(v) -> F.Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def parse_documents(docs: DataFrame, kind: str) -> DataFrame:
    """Documents of one ``kind`` with their parsed body ``v`` (null when malformed).

    The caller's session must keep the last value of a repeated name
    (:data:`DUPLICATE_KEYS_SETTING`); :func:`load_cash_lists` and
    :func:`load_nicknames` set it.
    """
    # The parser stops at the end of the first value. A body that is one value and
    # nothing else also parses as the only element of a list and as a member.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"d":'), "body", F.lit("}")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & member.isNotNull()
    return docs.where(F.col("kind") == kind).select(
        "doc_id", "path", F.when(alone, F.try_parse_json(F.col("body"))).alias("v")
    )


def cash_lists(docs: DataFrame) -> DataFrame:
    """``doc_id, symbol, ok`` from the ``config`` documents.

    A valid document (one JSON object whose ``cash_symbols`` is a list of
    strings) gives one row per distinct ticker, exactly as written. Any other
    document gives one row with a null symbol and ``ok`` false.
    """
    parsed = parse_documents(docs, "config")
    member = F.try_variant_get(F.col("v"), "$.cash_symbols", "array<variant>")
    all_strings = F.forall(member, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)))
    valid = _is_object(F.col("v")) & member.isNotNull() & F.coalesce(all_strings, F.lit(False))
    checked = parsed.withColumn("ok", valid).withColumn(
        "tickers", F.when(F.col("ok"), F.try_variant_get(F.col("v"), "$.cash_symbols", "array<string>"))
    )
    good = (
        checked.where("ok")
        .select("doc_id", F.explode(F.array_distinct("tickers")).alias("symbol"), "ok")
    )
    bad = checked.where(~F.col("ok")).select("doc_id", F.lit(None).cast("string").alias("symbol"), "ok")
    return good.unionByName(bad)


def nickname_maps(docs: DataFrame) -> DataFrame:
    """``doc_id, account, nickname, status`` from the ``nicknames`` documents.

    A malformed body gives one row with status ``malformed``; a valid object
    without a ``nicknames`` object gives one row with status ``absent``.
    Otherwise each member with a string value gives one ``ok`` row; the
    member name is kept exactly (mask and spaces), and a repeated name keeps
    its last value. Members with other values give no row.
    """
    parsed = parse_documents(docs, "nicknames")
    member = F.variant_get(F.col("v"), "$.nicknames", "variant")
    status = (
        F.when(~_is_object(F.col("v")), F.lit("malformed"))
        .when(~_is_object(member), F.lit("absent"))
        .otherwise(F.lit("ok"))
    )
    checked = parsed.withColumn("status", status)
    pairs = checked.where(F.col("status") == "ok").select(
        "doc_id",
        F.explode(F.variant_get(F.col("v"), "$.nicknames", "map<string,variant>")).alias("account", "value"),
        "status",
    )
    good = pairs.where(F.coalesce(F.schema_of_variant("value") == "STRING", F.lit(False))).select(
        "doc_id",
        "account",
        F.variant_get(F.col("value"), "$", "string").alias("nickname"),
        "status",
    )
    other = checked.where(F.col("status") != "ok").select(
        "doc_id",
        F.lit(None).cast("string").alias("account"),
        F.lit(None).cast("string").alias("nickname"),
        "status",
    )
    return good.unionByName(other)


def _report(rows: DataFrame, condition: F.Column, what: str, level: int) -> int:
    """Log one message per flagged document; return how many there were."""
    flagged = rows.where(condition).select("doc_id").distinct()
    count = 0
    for row in flagged.toLocalIterator():
        count += 1
        log.log(level, "settings document %s: %s", row["doc_id"], what)
    return count


def load_cash_lists(spark: SparkSession, docs: DataFrame, report: bool = True) -> DataFrame:
    """Parse the config documents; log every invalid one as an error.

    The returned table holds a row for each invalid document too (``ok``
    false), so a failure is part of the result, never a silent skip.
    """
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
    rows = cash_lists(docs)
    if report:
        _report(rows, ~F.col("ok"), "invalid configuration (no usable cash_symbols list)", logging.ERROR)
    return rows


def load_nicknames(spark: SparkSession, docs: DataFrame, report: bool = True) -> DataFrame:
    """Parse the nickname documents; log a warning per malformed one and go on."""
    spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
    rows = nickname_maps(docs)
    if report:
        _report(rows, F.col("status") == "malformed", "malformed nicknames document, no labels", logging.WARNING)
    return rows
