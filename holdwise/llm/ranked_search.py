"""Ranked lexical search: the best documents for each text of a query set.

Queries are answered term by term, rarest term first. A document gets an accumulator when a
query's term names it, until the terms that are left can't lift a new document to the k-th best
partial score any more. From then on only documents that have an accumulator are updated, so the
long lists of common words are mostly skipped and the scores that stay are exact.

The query set travels to the tasks in blocks of bounded size. One pass over the documents keeps
what a block asks for as inverted segments, written to the shared folder; a second pass over these
scores them. Documents are never shuffled, and a common word's list is spread over all segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.llm import words as w
from holdwise.session import shared_root

BEST = 10
BLOCK_CHARACTERS = 8 << 20
# How far a document's length counts, in percent, and how fast further occurrences wear off.
LENGTH_PART, SATURATION = 75, 8
NO_ID = (1 << 63) - 1

# Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
_TERMS = w.lower_ascii(np.arange(256, dtype=np.uint8))
_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

SEGMENT = "docs array<long>, sizes array<int>, terms array<int>, counts array<int>, places array<int>, times array<int>"


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, term fingerprints and each term's row, for a block of texts at a time."""
    for rows, data, offsets in w.blocks(batch):
        data = _TERMS[data]
        starts, lengths, doc = w.words(data, offsets)
        yield rows, w.span_hash(data, starts, lengths), doc


@dataclass
class QueryBlock:
    """Queries as term numbers with their repeats, and the fingerprints of all their terms, sorted."""

    items: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def build(cls, items: list, texts: list[str | None]) -> QueryBlock:
        hashes = [np.zeros(0, np.uint64)] * len(texts)
        for rows, found, doc in _terms(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})):
            hashes[rows] = np.split(found, np.searchsorted(doc, np.arange(1, rows.stop - rows.start)))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        found = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
        return cls(items, vocabulary, [t for t, _ in found], [n for _, n in found])


def query_blocks(queries: DataFrame, limit: int = BLOCK_CHARACTERS) -> Iterator[QueryBlock]:
    """The different queries (item_id, text) in blocks of about ``limit`` characters."""
    known = queries.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    count = (known.agg(F.sum(F.length("text"))).first()[0] or 0) // limit + 1
    for i in range(count):
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).orderBy("item_id", "text").collect()
        yield QueryBlock.build([r.item_id for r in part], [r.text for r in part])


def _segments(vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One inverted segment of each batch: documents with their lengths, and lists of the asked terms."""
    for batch in batches:
        sizes, keys, times = np.zeros(len(batch), np.int64), [], []
        for rows, hashes, doc in _terms(batch):
            sizes[rows] = np.bincount(doc, minlength=rows.stop - rows.start)
            if not len(vocabulary):
                continue
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = vocabulary[term] == hashes
            key, n = np.unique(term[hit] * len(batch) + doc[hit] + rows.start, return_counts=True)
            keys.append(key)
            times.append(n)
        key = np.concatenate([np.zeros(0, np.int64), *keys])
        order = np.argsort(key, kind="stable")
        term, place = np.divmod(key[order], max(1, len(batch)))
        terms, counts = np.unique(term, return_counts=True)
        times = np.concatenate([np.zeros(0, np.int64), *times])[order]
        columns = [batch.column("doc").to_numpy(), *(x.astype(np.int32) for x in (sizes, terms, counts, place, times))]
        yield pa.RecordBatch.from_pydict({name.split()[0]: [x] for name, x in zip(SEGMENT.split(", "), columns, strict=True)})


class Scorer:
    """The ``best`` documents of each query over the segments of one task."""

    def __init__(self, queries: QueryBlock, found_in: np.ndarray, documents: int, length: int, best: int = BEST):
        self.queries, self.documents, self.length, self.best = queries, documents, length, best
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in found_in], np.int64)
        # Rarest first.
        order = [np.argsort(found_in[t], kind="stable") for t in queries.terms]
        self.terms = [t[o] for t, o in zip(queries.terms, order, strict=True)]
        self.repeats = [n[o] for n, o in zip(queries.repeats, order, strict=True)]
        self.top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]

    def add(self, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, times: np.ndarray) -> None:
        if not len(terms):
            return
        norm = 100 - LENGTH_PART + LENGTH_PART * sizes.astype(np.int64) * self.documents // self.length
        times = times.astype(np.int64)
        gains = np.repeat(self.weights[terms], counts) * (1_000_000_000 * times // (1000 * times + SATURATION * norm[places]))
        ends = np.cumsum(counts)
        starts = ends - counts
        most = np.maximum.reduceat(gains, starts)
        for query, (wanted, repeats) in enumerate(zip(self.terms, self.repeats, strict=True)):
            at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
            here = terms[at] == wanted
            at, repeats = at[here], repeats[here]
            self.top[query] = self._best(query, docs, [(places[starts[i]:ends[i]], gains[starts[i]:ends[i]] * n) for i, n in zip(at, repeats, strict=True)], most[at] * repeats)

    def _best(self, query: int, docs: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known_scores, known_docs = self.top[query]
        bar = int(known_scores[-1]) if len(known_scores) == self.best else 1
        left = np.cumsum(most[::-1])[::-1]
        totals, growing = np.zeros(len(docs), np.int64), True
        for (places, gains), bound in zip(lists, left, strict=True):
            if growing and len(totals) > self.best:
                bar = max(bar, int(np.partition(totals, -self.best)[-self.best]))
            # A new document with just the k-th best score may still win by its smaller id.
            growing = growing and bound >= bar
            if not growing:
                held = totals[places] > 0
                places, gains = places[held], gains[held]
            totals[places] += gains
        if len(totals) > self.best:
            bar = max(bar, int(np.partition(totals, -self.best)[-self.best]))
        good = np.flatnonzero(totals >= bar)
        scores, ids = np.append(known_scores, totals[good]), np.append(known_docs, docs[good])
        order = np.lexsort((ids, -scores))[:self.best]
        return scores[order], ids[order]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(s) for s, _ in self.top]
        return pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(sizes)), sizes),
            "doc": np.concatenate([np.zeros(0, np.int64), *(d for _, d in self.top)]),
            "score": np.concatenate([np.zeros(0, np.int64), *(s for s, _ in self.top)]),
        })


def _search(documents: DataFrame, queries: QueryBlock, best: int) -> DataFrame:
    """The best documents of each task for every query of the block: query, doc, score."""
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)
    segments = documents.mapInArrow(lambda batches: _segments(vocabulary.value, batches), SEGMENT).checkpoint()
    total = lambda change: F.aggregate("sizes", F.lit(0).cast("long"), change)
    whole = segments.agg(
        F.sum(total(lambda n, x: n + F.when(x > 0, 1).otherwise(0))).alias("documents"), F.sum(total(lambda n, x: n + x)).alias("length")
    ).first()
    # One number for each term of the query block, whatever the size of the corpus.
    found_in = np.zeros(len(queries.vocabulary), np.int64)
    lists = segments.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts").alias("found_in"))
    for row in lists.collect():
        found_in[row["terms"]] = row["found_in"]
    scorer = spark.sparkContext.broadcast(Scorer(queries, found_in, whole["documents"] or 0, whole["length"] or 1, best))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scorer.value
        fresh = Scorer.__new__(Scorer)
        fresh.__dict__ = own.__dict__ | {"top": list(own.top)}
        for batch in batches:
            for i in range(len(batch)):
                fresh.add(*(batch.column(c)[i].values.to_numpy() for c in range(batch.num_columns)))
        yield fresh.rows()

    return segments.mapInArrow(score, "query long, doc long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every query, by summed weights of the terms they share.

    ``documents`` has doc_id (an integer) and text, ``queries`` has item_id and text. Returns
    item_id, rank (from 1), doc_id and score. Terms are runs of letters and digits, lower-cased in
    ASCII. Rare terms weigh more, further occurrences in a document count less and less, and so do
    those in long documents. Equal scores are ranked by doc_id, rows without one last. Null and
    empty texts have no terms: they are never found, and as queries find nothing. Equal query rows
    are answered once, repeated documents are each ranked; an empty table on either side gives an
    empty result. Other columns are ignored.
    """
    shared_root(documents.sparkSession)
    kind = queries.schema["item_id"].dataType
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("string").alias("text"))
    found = []
    for block in query_blocks(queries):
        names = documents.sparkSession.createDataFrame(list(enumerate(block.items)), f"query long, item_id {kind.simpleString()}")
        ranked = _search(texts, block, best).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc")))
        found.append(ranked.filter(F.col("rank") <= best).join(F.broadcast(names), "query"))
    doc = F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")
    return reduce(DataFrame.unionByName, found).select("item_id", "rank", doc, "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``documents`` that share most with each text of ``benchmark``."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(documents, benchmark)
