"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change row says what happened to a document: an insert adds its count, a delete takes it
away, and a revision takes the old count away and adds the new one. Totals are sums, so a batch
is first reduced to one small row per group and only that is stored. Each batch has a folder of
its own named by its id; committing a batch again replaces the folder, so a repeated or retried
commit changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import tokens
from holdwise.llm import words as w
from holdwise.session import fresh_dir
from holdwise.streaming.sinks import path_exists

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
# Bytes of text that make about one token: the count of a document until it has been tokenized.
BYTES_PER_TOKEN = 4


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with n_tokens, the number of ids of the whole text, in place of the text."""
    others = [c for c in documents.columns if c not in ("text", "n_tokens")]
    schema = documents.select(others).schema.add("n_tokens", "long")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokens.word_tokenizer(tokenizer)
        for batch in batches:
            sizes = [np.diff(words.encode(data, offsets)[1]) for _, data, offsets in w.blocks(batch)]
            found = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), found], [*others, "n_tokens"])

    return documents.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(count, schema)


class TokenRollup:
    """Totals stored below ``path`` as one folder of group deltas per committed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Store a batch of changes; the same id again replaces what it stored before.

        ``changes`` has the key columns, old_tokens (null for an insert) and new_tokens (null for
        a delete). A row with neither count changes nothing; null keys form a group of their own;
        repeated rows each count, as each is a change.
        """
        old, new = F.col("old_tokens"), F.col("new_tokens")
        delta = changes.groupBy(*KEYS).agg(
            F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
            F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"),
        )
        delta.repartition(1).write.mode("overwrite").parquet(f"{self.path}/batch={quote(batch_id, safe='')}")

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that still has documents, over all batches; none before the first."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], TOTALS)
        stored = self.spark.read.parquet(self.path)
        sums = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of ``documents`` with one document of each text.

    Documents come in with an estimate from their size, each is revised once its tokens are counted,
    and then exact copies are deleted, all but that with the smallest doc_id. An empty table has no totals.
    """
    path = os.path.join(tokens.default_folder(), tokens.VOCABULARY)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    named = documents.select(
        "doc_id", "source", "lang", F.lit(tokens.VOCABULARY.removesuffix(".json")).alias("tokenizer"),
        F.floor(F.octet_length(text) / BYTES_PER_TOKEN).alias("estimate"), F.sha2(text, 256).alias("digest"), "text",
    )
    ledger = fresh_dir(spark, "token-ledger")
    token_counts(named, path).write.parquet(ledger)
    counted = spark.read.parquet(ledger)

    rollup, none = TokenRollup(spark, fresh_dir(spark, "token-rollup")), F.lit(None).cast("long")
    change = lambda rows, old, new: rows.select(*KEYS, old.alias("old_tokens"), new.alias("new_tokens"))
    estimate, exact = F.col("estimate"), F.col("n_tokens")
    rollup.commit("load", change(counted, none, estimate))
    rollup.commit("count", change(counted, estimate, exact))
    # All rows of a text go and its first comes back, so that copies need not meet in a join.
    first = F.min(F.struct("doc_id", *KEYS, "n_tokens")).alias("first")
    firsts = counted.groupBy("digest").agg(first).select("first.*")
    rollup.commit("drop-copies", change(counted, exact, none).unionByName(change(firsts, none, exact)))
    return rollup.totals()
