"""Exact similarity join of documents by the Jaccard index of their word shingles.

Documents with equal shingle sets form one class, so copies are joined once. Each class's
shingles are put in one global order, rare ones first; two sets that are similar enough share a
shingle within their first few. These prefixes make an inverted index whose lists know each
entry's size and position, and entries that size or position rules out are skipped.

Sets in one list are mostly near copies of each other. Comparing all pairs would cost the square
of the group, so answers are derived from those of a similar set: every round, the first sets of
each list act as pivots and only sets of other components are compared with them. Members linked
to a pivot share its component from then on and are never compared with each other. The number of
pivots grows eightfold each round, and a list is done when one component is left or all its sets were pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.llm import words as w
from holdwise.llm.row_keys import ROW_KEY, packed, unpacked, with_row_keys
from holdwise.operators.dimensions import checked_broadcast
from holdwise.session import shared_root

WORDS, PERCENT = 5, 80
SKETCH_BITS = 20
SKETCH_PARTS = 64
PIVOT_GROWTH = 8
# Tables of two or three numbers a row are broadcast up to this length. Each passes through the driver,
# which holds several at a time, at about ten times their size while it builds them.
SLIM_ROWS = 100_000
# Texts compared with one pivot in one go.
SHARE_ROWS = 1_000
# Width of a block of set sizes, in steps from a size to the largest that can be similar to it.
BLOCK_STEPS = 4


def _saved(df: DataFrame, counted: Column | None = None) -> tuple[DataFrame, int]:
    """``df`` checkpointed, and its number of rows (or of ``counted`` ones), taken while it is written."""
    seen = Observation()
    rows = F.count_if(F.lit(True) if counted is None else counted)
    saved = df.observe(seen, rows.alias("rows")).checkpoint()
    return saved, seen.get["rows"]


def _small(df: DataFrame, bound: int) -> DataFrame:
    """``df`` broadcast if ``bound``, a number of rows it can't exceed, or else a count, proves it small."""
    return F.broadcast(df) if bound <= SLIM_ROWS else checked_broadcast(df, SLIM_ROWS)


def _shingle_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct shingle fingerprints of each document: rows, fingerprints (ascending per row), offsets."""
    for rows, data, offsets in w.blocks(batch):
        count = len(offsets) - 1
        data = w.lower_ascii(data)
        starts, lengths, doc = w.words(data, offsets)
        hashes = w.span_hash(data, starts, lengths)
        grams, at = w.ngrams(hashes, doc, n)
        owner = doc[at]
        # A text of fewer words is one shingle: its whole word sequence.
        size = np.bincount(doc, minlength=count)
        short = np.flatnonzero((size > 0) & (size < n))
        first = np.searchsorted(doc, short)
        whole = [w.ngrams(hashes[f:f + k], np.zeros(k, np.int8), k)[0] ^ np.uint64(k) for f, k in zip(first, size[short], strict=True)]
        grams, owner = np.concatenate([grams, *whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
        at = np.searchsorted(owner, np.arange(count + 1))
        for a, b in zip(at[:-1], at[1:], strict=True):
            grams[a:b].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[new], owner[new]
        yield rows, grams, np.searchsorted(owner, np.arange(count + 1))


def _frequency_sketch(documents: DataFrame, n: int) -> np.ndarray:
    """How many documents hold a shingle of each bucket: a table of fixed size over the whole corpus."""
    part = (1 << SKETCH_BITS) // SKETCH_PARTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            for _, grams, _ in _shingle_sets(batch, n):
                total += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(-1, part)], pa.binary())],
            ["part", "counts"],
        )

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part int, counts binary"
    summed = documents.select("text").mapInArrow(count, schema).repartition(SKETCH_PARTS, "part").mapInArrow(add, schema)
    counts = np.zeros((SKETCH_PARTS, part), np.int64)
    for row in summed.collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    # Only the order matters, and a logarithmic scale keeps it in one byte a bucket.
    return np.minimum(np.log2(counts.ravel() + 1) * 6, 255).astype(np.uint8)


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set of each size are sure to hold one of any similar set's."""
    return size - (percent * size + 99) // 100 + 1


def _classes(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, size and a 128-bit name of the shingle set of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams, at in _shingle_sets(batch, n):
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(grams * k), dtype=np.uint64)]) for k in w.SALTS]
                halves = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
                ids = batch.column("doc_id")[rows.start:rows.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(at)), *halves], ["doc_id", "n_shingles", "a", "b"])

    return documents.select("doc_id", "text").mapInArrow(name, f"doc_id {kind}, n_shingles long, a long, b long")


def _index(documents: DataFrame, n: int, percent: int, order: np.ndarray) -> DataFrame:
    """Prefix entries (token, id, size, position) of every set that can be similar to a different one."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams, at in _shingle_sets(batch, n):
                size = np.diff(at)
                rank = shared.value[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
                key = (rank << np.uint64(56)) | (grams >> np.uint64(8))
                # With too few shingles, one more already is too much, and copies are one class.
                count = np.where(100 * size >= percent * (size + 1), _prefix(size, percent), 0)
                first = [a + np.argsort(key[a:a + n], kind="stable")[:k] for a, n, k in zip(at[:-1], size, count, strict=True) if k]
                chosen = np.concatenate([np.zeros(0, np.int64), *first])
                owner = np.repeat(np.arange(len(size)), count)
                position = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                ids = batch.column("doc_id")[rows.start:rows.stop].take(pa.array(owner))
                # Tokens lose their last bytes to save traffic; a chance match costs a comparison, no more.
                yield pa.RecordBatch.from_arrays(
                    [pa.array((grams[chosen] & ~np.uint64(0xFFFF)).view(np.int64)), ids, pa.array(size[owner].astype(np.int32)), pa.array(position.astype(np.int32))],
                    ["token", "id", "size", "position"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(entries, f"token long, id {kind}, size int, position int")


def _linked(pairs: DataFrame, count: int, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the ``count`` ``pairs`` (id, pivot) whose sets are similar enough, compared exactly.

    Texts travel, not sets: they are shorter, and compress. Those to be compared with one pivot
    follow its text, in several shares if they are many, so only a pivot's set is ever kept.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, np.uint64)
        for batch in batches:
            leads = batch.column("leads").to_pylist()
            keep = [False] * len(leads)
            for rows, grams, at in _shingle_sets(batch, n):
                for i, a, b in zip(range(rows.start, rows.stop), at[:-1], at[1:], strict=True):
                    if leads[i]:
                        pivot = grams[a:b].copy()
                    else:
                        common = len(np.intersect1d(grams[a:b], pivot, assume_unique=True))
                        keep[i] = bool(100 * common >= percent * (len(pivot) + b - a - common))
            yield batch.select(["id", "pivot"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["id"].dataType.simpleString()
    shares = pairs.groupBy("pivot").agg(F.ceil(F.count("id") / SHARE_ROWS).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("id"), F.col("shares")).cast("int").alias("share")
    asked = pairs.join(_small(shares, count), "pivot").select("id", "pivot", share, F.lit(False).alias("leads"))
    heads = shares.select(
        F.col("pivot").alias("id"), "pivot", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(True).alias("leads")
    )
    rows = documents.withColumnRenamed("doc_id", "id").join(_small(asked.unionByName(heads), 2 * count), "id")
    rows = rows.repartition("pivot", "share").sortWithinPartitions("pivot", "share", F.desc("leads"))
    return rows.select("id", "pivot", "leads", "text").mapInArrow(compare, f"id {kind}, pivot {kind}")


def _merged_labels(labels: DataFrame, members: int, links: DataFrame) -> DataFrame:
    """``labels`` (``members`` rows) after most of the components that ``links`` connect were merged.

    Equal labels always mean one component. Some components may still have several labels, which
    costs comparisons and no links.
    """
    side = lambda name, label: _small(labels.select(F.col("id").alias(name), F.col("component").alias(label)), members)
    met = links.join(side("id", "u"), "id").join(side("pivot", "v"), "pivot").filter("u != v")
    lower, count = _saved(met.groupBy(F.greatest("u", "v").alias("component")).agg(F.min(F.least("u", "v")).alias("lower")))
    lower = _small(lower, count)
    for _ in range(3):
        labels = labels.join(lower, "component", "left").select("id", F.coalesce("lower", "component").alias("component"))
    return labels.checkpoint()


def _components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: id, component."""
    both, ends = _saved(links.unionByName(links.select(F.col("pivot").alias("id"), F.col("id").alias("pivot"))).distinct())
    roots = both.groupBy("id").agg(F.min("pivot").alias("near")).select("id", F.least("id", "near").alias("component")).checkpoint()
    changed = ends
    while changed:
        near = both.join(_small(roots.withColumnRenamed("id", "pivot"), ends), "pivot").groupBy("id").agg(F.min("component").alias("near"))
        now = near.join(_small(roots, ends), "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("root"))
        # Taking the root's root as well makes the rounds logarithmic in the longest chain.
        now = now.join(_small(roots.select(F.col("id").alias("root"), F.col("component").alias("far")), ends), "root")
        now, changed = _saved(now.select("id", "old", F.least("root", "far").alias("component")), F.col("component") != F.col("old"))
        roots = now.drop("old")
    return roots


def similar_components(documents: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size and component of every document, linking those with a Jaccard index of ``percent`` or more.

    ``documents`` has doc_id (unique and never null) and text. Words are lower-cased in ASCII;
    shingles are runs of ``n`` words, or the whole text if it has fewer. Null, empty and wordless
    texts have no shingles and link with nothing. component_id is the smallest id that links reach.
    """
    spark = documents.sparkSession
    shared_root(spark)
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    named, total = _saved(_classes(documents, n))
    classes = named.filter("n_shingles > 0").groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("id"))
    classes, different = _saved(classes)

    copies = named.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(F.col("doc_id").alias("id"))
    entries = _index(documents, n, percent, _frequency_sketch(documents, n))
    index, left = _saved(_shared_entries(entries.join(_small(copies, total - different), "id", "left_anti")))
    index = index.withColumn("component", F.col("id"))
    labels, members = _saved(index.select("id", "component").distinct())

    low, high, found = 0, 1, []
    while left:
        pairs, count = _saved(_open_pairs(index, low, high, percent))
        if count:
            links, linked = _saved(_linked(pairs, count, documents, n, percent))
            if linked:
                found.append(links)
                labels = _merged_labels(labels, members, links)
                index = index.drop("component").join(_small(labels, members), "id")
        low, high = high, PIVOT_GROWTH * high + 1
        # Lists with one label, or without sets that have yet to act as pivots, are done.
        state = index.groupBy("token").agg(
            F.min("component").alias("first"), F.max("component").alias("last"), F.max("rank").alias("most")
        )
        live = state.filter((F.col("first") != F.col("last")) & (F.col("most") >= low)).select("token")
        index, left = _saved(index.join(live, "token", "left_semi"))

    if found:
        labels = _components(reduce(DataFrame.unionByName, found))
    joined = classes.join(labels, "id", "left").select("a", "b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return named.join(joined, ["a", "b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Entries of lists with at least two sets, each with a random rank below the list's length.

    Lists are counted where they meet, so entries are made and moved once.
    """
    counted = entries.withColumn("count", F.count("*").over(Window.partitionBy("token"))).filter("count > 1")
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    return counted.withColumn("rank", (share * F.col("count")).cast("long")).drop("count")


def _open_pairs(index: DataFrame, low: int, high: int, percent: int) -> DataFrame:
    """Pairs of a set and a pivot (ranks ``low`` to ``high``) of one list but different components.

    Lists are cut into blocks by set size. A pivot goes to those that can hold a similar set, mostly
    one and never more than two, and skips all others. Within a block, the position of a shared shingle
    bounds the overlap that is still possible after it.
    """
    step = math.log(100 / percent) * 1.0001 if percent < 100 else 1.0
    block = lambda shift: F.floor((F.log("size") + shift) / (BLOCK_STEPS * step))
    # Ranks below were pivots before, and met all others of their lists then.
    marked = index.filter(F.col("rank") >= low).withColumn("block", block(0))
    pivots = marked.filter(F.col("rank") < high).select(
        "token", F.explode(F.sequence(block(-step), block(step))).alias("block"),
        *(F.col(c).alias(f"pivot_{c}") for c in ("id", "size", "position", "rank", "component")),
    )
    left = F.least(F.col("size") - F.col("position"), F.col("pivot_size") - F.col("pivot_position"))
    return (
        marked.join(pivots, ["token", "block"])
        .filter(F.struct("rank", "id") > F.struct("pivot_rank", "pivot_id"))
        .filter(F.col("component") != F.col("pivot_component"))
        .filter((100 + percent) * left >= percent * (F.col("size") + F.col("pivot_size")))
        .select("id", F.col("pivot_id").alias("pivot")).distinct()
    )


def one_of_each(documents: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents``, all columns, with only the smallest id of each group of near duplicates.

    doc_id must be an integer. Rows that share one are compared like any others: of equal texts one
    row stays, and a different text stays too. Null, empty and wordless texts all stay, and an
    empty table stays empty. Other columns may have any names.
    """
    shared_root(documents.sparkSession)
    keyed = with_row_keys(packed(documents))
    found = similar_components(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), n, percent)
    dropped = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(ROW_KEY))
    return unpacked(keyed.join(checked_broadcast(dropped, SLIM_ROWS), ROW_KEY, "left_anti"), documents.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their three-word shingles."""
    return similar_components(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
