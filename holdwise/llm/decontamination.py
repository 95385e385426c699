"""Benchmark decontamination by greedy string tiling.

A benchmark passage may sit in a document with its sentences reordered, so a longest common
substring or an n-gram count alone misjudges it. Runs of five words that a document shares with
a passage are seeds; equal seeds are found by running fingerprints. Seeds grow into maximal
matches, and the longest match is marked again and again, never using a word twice, until none
of five words is left. A document is contaminated when the tiles cover enough of the passage.

The benchmark is the query set and every document is compared with all of it. It travels to the
tasks in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import words as w

SEED_WORDS = 5
COVERED = 0.6
BLOCK_CHARACTERS = 8 << 20
ROWS_AT_ONCE = 500
PAIRS_AT_ONCE = 1 << 18

_NO_SPACES = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_PLAIN = w.lower_ascii(np.arange(256, dtype=np.uint8))
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0x20


def _word_hashes(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word fingerprints without case and ASCII punctuation: rows, hashes and each word's row in the block."""
    for begin in range(0, len(batch), ROWS_AT_ONCE):
        text = pc.utf8_lower(batch.column("text").slice(begin, ROWS_AT_ONCE))
        # Scripts without spaces between words are compared by character.
        text = pc.replace_substring_regex(text, _NO_SPACES, r" \0 ")
        for rows, data, offsets in w.blocks(pa.RecordBatch.from_arrays([text], ["text"])):
            data = _PLAIN[data]
            starts, lengths, doc = w.words(data, offsets)
            yield slice(begin + rows.start, begin + rows.stop), w.span_hash(data, starts, lengths), doc


def tile(text: np.ndarray, passage: np.ndarray, size: np.ndarray, words: int, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (text start, passage start, words) from all longest runs that both share.

    ``words`` is the length of the passage. Each tile is the longest run left of which no word is taken.
    """
    text = text - text.min()
    free_text, free_passage = np.ones((text + size).max(), bool), np.ones(words, bool)
    order = np.lexsort((text, passage, -size))
    parts: list[tuple[int, int, int]] = []
    tiles = []
    while len(order) or parts:
        run = (-int(size[order[0]]), int(passage[order[0]]), int(text[order[0]])) if len(order) else None
        if parts and (run is None or parts[0] < run):
            run = heapq.heappop(parts)
        else:
            order = order[1:]
        length, p, t = -run[0], run[1], run[2]
        free = free_text[t:t + length] & free_passage[p:p + length]
        if free.all():
            tiles.append((t, p, length))
            free_text[t:t + length] = free_passage[p:p + length] = False
            # Runs without room in the passage are dropped together, as a repeated word has very many.
            room = np.convolve(free_passage, np.ones(least, int), "valid") == least
            before = np.concatenate([[0], np.cumsum(room)])
            order = order[before[passage[order] + size[order] - least + 1] > before[passage[order]]]
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= least:
                heapq.heappush(parts, (a - b, p + a, t + a))
    return tiles


@dataclass
class PassageIndex:
    """A block of benchmark passages: their words one after another, each word's passage, and the sorted seeds."""

    items: list
    words: np.ndarray
    owner: np.ndarray
    seeds: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, items: list, texts: list[str | None]) -> PassageIndex:
        words, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for rows, found, doc in _word_hashes(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])):
            words.append(found)
            owner.append(doc + rows.start)
        words, owner = np.concatenate(words), np.concatenate(owner)
        seeds, place = w.ngrams(words, owner, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        return cls(items, words, owner, seeds[order], place[order])

    def shared_runs(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text place, passage place and words of all longest runs, of a seed's words or more, that both hold.

        A word repeated in both makes a pair of places for each two of its seeds. Pairs are made in
        parts, and only those that begin or end a run are kept.
        """

        def same(t: np.ndarray, p: np.ndarray, step: int) -> np.ndarray:
            a, b = t + step, p + step
            inside = (a >= 0) & (a < len(hashes)) & (b >= 0) & (b < len(self.words))
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            return inside & (hashes[a] == self.words[b]) & (doc[a] == doc[t]) & (self.owner[b] == self.owner[p])

        grams, at = w.ngrams(hashes, doc, SEED_WORDS)
        low = np.searchsorted(self.seeds, grams)
        hit = np.flatnonzero(np.append(self.seeds, np.uint64(0))[low] == grams) if len(self.seeds) else low[:0]
        hit = hit[low[hit] < len(self.seeds)]
        low, at = low[hit], at[hit]
        count = np.searchsorted(self.seeds, grams[hit], "right") - low
        ends = np.cumsum(count)
        first, last, begin = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)], 0
        while begin < len(at):
            done = ends[begin] - count[begin]
            stop = max(begin + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            n = count[begin:stop]
            t = np.repeat(at[begin:stop], n)
            p = self.place[np.arange(len(t)) + np.repeat(low[begin:stop] - (ends[begin:stop] - n - done), n)]
            true = np.logical_and.reduce([same(t, p, i) for i in range(SEED_WORDS)])
            t, p = t[true], p[true]
            for kept, step in ((first, -1), (last, SEED_WORDS)):
                edge = ~same(t, p, step)
                kept.append(np.stack([t[edge], p[edge]]))
            begin = stop
        # Runs at one distance between text and passage follow each other, so beginnings and ends pair up in order.
        first, last = (x[:, np.lexsort((x[0], x[0] - x[1]))] for x in (np.concatenate(first, 1), np.concatenate(last, 1)))
        return first[0], first[1], last[0] - first[0] + SEED_WORDS

    def leaks(self, hashes: np.ndarray, doc: np.ndarray, covered: float) -> Iterator[tuple[int, int, float, int]]:
        """Row, passage number, covered share and number of tiles of every contaminated document."""
        bounds = np.searchsorted(self.owner, np.arange(len(self.items) + 1))
        sizes = np.diff(bounds)
        # A passage shorter than a seed is one itself; a single word is too little to tell.
        for size in set(sizes[(sizes > 1) & (sizes < SEED_WORDS)].tolist()):
            grams, at = w.ngrams(hashes, doc, size)
            numbers = np.flatnonzero(sizes == size)
            names = np.concatenate([w.ngrams(self.words[bounds[i]:bounds[i + 1]], np.zeros(size, np.int8), size)[0] for i in numbers])
            found = np.isin(grams, names)
            for row, name in set(zip(doc[at[found]].tolist(), grams[found].tolist(), strict=True)):
                yield from ((row, number, 1.0, 1) for number in numbers[names == np.uint64(name)].tolist())
        text, place, length = self.shared_runs(hashes, doc)
        key = doc[text] * len(self.items) + self.owner[place]
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            row, number = divmod(int(key[group[0]]), len(self.items))
            size, starts = int(sizes[number]), place[group] - bounds[number]
            # Tiles can't cover more than the runs do.
            cover = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length[group], minlength=size + 1)
            if np.count_nonzero(np.cumsum(cover)) < covered * size:
                continue
            tiles = tile(text[group], starts, length[group], size)
            share = sum(words for *_, words in tiles) / size
            if share >= covered:
                yield row, number, share, len(tiles)


def benchmark_blocks(benchmark: DataFrame, limit: int = BLOCK_CHARACTERS) -> Iterator[PassageIndex]:
    """The benchmark as indexes of about ``limit`` characters each."""
    known = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    count = size // limit + 1
    for i in range(count):
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).orderBy("item_id", "text").collect()
        yield PassageIndex.build([r.item_id for r in part], [r.text for r in part])


def find_leaks(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Every document and benchmark passage of which the document's tiles cover at least ``covered``.

    Returns doc_id, item_id, coverage and tiles. Null and empty texts leak nothing. Passages of two
    to four words must be there as they are, and single words are too short to tell. Repeated rows
    are each reported, and an empty table on either side gives an empty result. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles int"
    narrow = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = None
    for index in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = []
                for rows, hashes, doc in _word_hashes(batch):
                    leaks += [(rows.start + r, shared.value.items[i], s, n) for r, i, s, n in shared.value.leaks(hashes, doc, covered)]
                if leaks:
                    rows, items, shares, tiles = zip(*leaks, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array(items), pa.array(shares), pa.array(tiles, pa.int32())],
                        ["doc_id", "item_id", "coverage", "tiles"],
                    )

        part = narrow.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """``documents``, all columns, without the rows that :func:`find_leaks` would report."""
    spark = documents.sparkSession
    for index in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def clean(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for rows, hashes, doc in _word_hashes(batch.select(["text"])):
                    keep[[rows.start + r for r, *_ in shared.value.leaks(hashes, doc, covered)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``documents`` that hold passages of ``benchmark``."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(documents, benchmark)
