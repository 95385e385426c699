"""Phrases of two and three words that occur together more often than their parts would suggest.

All phrase counts of a corpus are too many for one machine. So every block of text becomes a small
weighted automaton: from its sorted phrases, paths are added one after the other, and phrases that
begin with the same two words share those steps. A step's weight is how often its phrase occurs.
The automata are cut at fixed prefix ranges, each range of all blocks goes to one task, and the
union there adds up the weights of equal paths. As a block names each phrase once, a common phrase
is no hot key, and a common word's phrases are spread by their second word.

Only paths of enough weight are kept. Their parts weigh at least as much, so parts are looked up by
joining the kept paths with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.llm import words as w
from holdwise.operators.dimensions import checked_broadcast
from holdwise.session import shared_root

LEAST = 10
SHOWN = 2000
# A phrase is dropped if a longer one that holds it has this share of its occurrences, in percent.
PART_OF_LONGER = 50
BLOCK_BYTES = 4 << 20
RANGES_PER_PARTITION = 4
NO_LANGUAGE = "und"
SHARES = 64

_LOWER = w.lower_ascii(np.arange(256, dtype=np.uint8))
_LOWER[list(b".,;:!?")] = 0x0A
_ENDS_PIECE = np.isin(np.arange(256), range(0x0A, 0x0E))


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key comes first, in ascending order of keys, and the summed weights of its places."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    starts = np.flatnonzero(new)
    return order[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def _step(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The state that a word leads to from another state."""
    return w.mix(state * w.SALTS[0] + word)


@dataclass
class PhraseCounts:
    """A weighted automaton over phrases of two and three words, in order of the first two.

    ``first`` and ``second`` are fingerprints of a pair's words and ``pairs`` is its weight; the
    next ``tails`` entries of ``third`` are the words that follow it, with weights ``triples``.
    """

    first: np.ndarray
    second: np.ndarray
    pairs: np.ndarray
    tails: np.ndarray
    third: np.ndarray
    triples: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, piece: np.ndarray) -> PhraseCounts:
        """Count the phrases of a run of words; none goes from one piece into another."""
        two = np.flatnonzero(piece[:-1] == piece[1:])
        one = np.ones(len(two), np.int64)
        three = two[:-1][np.diff(two) == 1] if len(two) else two
        return cls.union(words[two], words[two + 1], one, words[three], words[three + 1], words[three + 2], one[:len(three)])

    @classmethod
    def union(cls, first: np.ndarray, second: np.ndarray, pairs: np.ndarray, a: np.ndarray, b: np.ndarray, third: np.ndarray, triples: np.ndarray, least: int = 1) -> PhraseCounts:
        """One automaton of weighted pairs (first, second) and triples (a, b, third), without paths lighter than ``least``."""
        state = _step(first, second)
        at, pairs = _sums(state, pairs)
        at, pairs = at[pairs >= least], pairs[pairs >= least]
        state, first, second = state[at], first[at], second[at]
        # A triple is no heavier than its first two words.
        begin = _step(a, b)
        pair = np.minimum(np.searchsorted(state, begin), max(0, len(state) - 1))
        kept = np.flatnonzero(state[pair] == begin) if len(state) else np.zeros(0, np.int64)
        pair, third, triples = pair[kept], third[kept], triples[kept]
        at, triples = _sums(_step(state[pair], third), triples)
        at, triples = at[triples >= least], triples[triples >= least]
        order = np.argsort(pair[at], kind="stable")
        at, triples = at[order], triples[order]
        return cls(first, second, pairs, np.bincount(pair[at], minlength=len(state)), third[at], triples)

    def ranges(self, count: int) -> Iterator[tuple[int, PhraseCounts]]:
        """The automaton cut into those of ``count`` prefix ranges that it has paths in."""
        part = _range(_step(self.first, self.second), count)
        after = np.concatenate([[0], np.cumsum(self.tails)])
        for i, a, b in _groups(part):
            c, d = after[a], after[b]
            yield i, PhraseCounts(self.first[a:b], self.second[a:b], self.pairs[a:b], self.tails[a:b], self.third[c:d], self.triples[c:d])


def _range(state: np.ndarray, count: int) -> np.ndarray:
    return ((state >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _groups(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and end of each run of equal values."""
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)], strict=True):
        if b > a:
            yield int(part[a]), a, b


WEIGHTS = {"pairs", "tails", "triples", "counts"}
PARTS = [f.name for f in fields(PhraseCounts)]
PACKED = "lang string, part int, words binary, counts binary, " + ", ".join(f"{name} binary" for name in PARTS)
FOUND = "lang string, size int, a long, b long, c long, word string, count long"


def _packed(count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of text, language and prefix range: the words and the phrases that begin there."""
    names = [x.split()[0] for x in PACKED.split(", ")]
    for batch in batches:
        for rows, data, offsets in w.blocks(batch, limit=BLOCK_BYTES):
            lower = _LOWER[data]
            starts, lengths, doc = w.words(lower, offsets)
            hashes = w.span_hash(lower, starts, lengths)
            piece = np.cumsum(_ENDS_PIECE[lower])[starts] + doc if len(starts) else starts
            langs = batch.column("lang")[rows.start:rows.stop].dictionary_encode()
            of_word = langs.indices.to_numpy()[doc]
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = np.flatnonzero(of_word == number)
                if not len(own):
                    continue
                out: dict[int, dict] = {}
                at, counts = _sums(hashes[own], np.ones(len(own), np.int64))
                for i, a, b in _groups(_range(hashes[own[at]], count)):
                    texts = [lower[s:s + n].tobytes() for s, n in zip(starts[own[at[a:b]]].tolist(), lengths[own[at[a:b]]].tolist(), strict=True)]
                    out.setdefault(i, {}).update(words=b" ".join(texts), counts=counts[a:b])
                for i, phrases in PhraseCounts.build(hashes[own], piece[own]).ranges(count):
                    out.setdefault(i, {}).update(vars(phrases))
                columns: dict[str, list] = {name: [] for name in names}
                for i, values in out.items():
                    columns["lang"].append(lang)
                    columns["part"].append(i)
                    for name in names[2:]:
                        value = values.get(name, b"")
                        columns[name].append(value if isinstance(value, bytes) else value.astype(np.int32 if name in WEIGHTS else np.uint64).tobytes())
                yield pa.RecordBatch.from_pydict(columns | {"part": pa.array(columns["part"], pa.int32())})


def _united(least: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed weights of each language and range, without those below ``least``; size 0 is the number of all words."""

    def rows(lang: str, size: int, counts: np.ndarray, *steps: np.ndarray, words: list | None = None) -> pa.RecordBatch:
        n = len(counts)
        steps = [pa.array(s.view(np.int64)) for s in steps] + [pa.nulls(n, pa.int64())] * (3 - len(steps))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array(np.full(n, size, np.int32)), *steps, pa.array(words or [None] * n, pa.string()), pa.array(counts)],
            [x.split()[0] for x in FOUND.split(", ")],
        )

    def union(lang: str, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = lambda name: np.frombuffer(b"".join(x for p in parts for x in p.column(name).to_pylist()), np.int32 if name in WEIGHTS else np.uint64)
        text = np.frombuffer(b" ".join(x for p in parts for x in p.column("words").to_pylist() if x), np.uint8)
        starts, lengths, _ = w.words(text, np.array([0, len(text)]))
        hashes, counts = w.span_hash(text, starts, lengths), get("counts").astype(np.int64)
        yield rows(lang, 0, np.array([counts.sum()]))
        at, counts = _sums(hashes, counts)
        at, counts = at[counts >= least], counts[counts >= least]
        found = [text[s:s + n].tobytes().decode() for s, n in zip(starts[at].tolist(), lengths[at].tolist(), strict=True)]
        yield rows(lang, 1, counts, hashes[at], words=found)
        first, second, pairs, tails = (get(name) for name in PARTS[:4])
        pair = np.repeat(np.arange(len(first)), tails)
        whole = PhraseCounts.union(first, second, pairs.astype(np.int64), first[pair], second[pair], get("third"), get("triples").astype(np.int64), least)
        yield rows(lang, 2, whole.pairs, whole.first, whole.second)
        pair = np.repeat(np.arange(len(whole.first)), whole.tails)
        yield rows(lang, 3, whole.triples, whole.first[pair], whole.second[pair], whole.third)

    waiting: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        keys = list(zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist(), strict=True))
        a = 0
        while a < len(keys):
            b = a
            while b < len(keys) and keys[b] == keys[a]:
                b += 1
            if keys[a] != key and waiting:
                yield from union(key[0], waiting)
                waiting = []
            key = keys[a]
            waiting.append(batch.slice(a, b - a))
            a = b
    if waiting:
        yield from union(key[0], waiting)


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Words and phrases of ``documents`` (lang, text) that occur ``least`` times or more in their language.

    Returns lang, size (1 to 3 words), fingerprints a, b and c of the words, the word itself (size
    1) and count. Rows of size 0 add up to the number of all words of a language.
    """
    count = RANGES_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.select("lang", "text").mapInArrow(lambda batches: _packed(count, batches), PACKED)
    dealt = packed.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return dealt.mapInArrow(lambda batches: _united(least, batches), FOUND)


def _score(together: str, left: str, right: str) -> Column:
    """floor(1000000 * together^2 / (left * right)) in exact decimals."""
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide(together) * wide(together), wide(left) * wide(right))


def collocations(documents: DataFrame, least: int = LEAST, shown: int = SHOWN) -> DataFrame:
    """The first ``shown`` phrases of each language by how closely their words stick together.

    ``documents`` has text and lang (null: ``und``). Texts are lower-cased in ASCII and end a piece
    at punctuation and line ends; phrases don't cross pieces. Returns lang, rank, phrase, a (its
    occurrences), l and r (those of its two parts, cut where they stick together least), n (all
    words of the language) and score. Phrases that mostly occur within a longer one are left out.
    Null, empty and wordless texts count nothing, repeated rows count each time, and an empty table
    gives an empty result. Other columns are ignored.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    found = phrase_counts(texts, least).checkpoint()
    n = found.filter("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    words = checked_broadcast(found.filter("size = 1").select("lang", "a", "word", "count"))
    pairs, triples = found.filter("size = 2"), found.filter("size = 3")

    def word(step: str) -> DataFrame:
        return words.select("lang", F.col("a").alias(step), F.col("word").alias(f"word_{step}"), F.col("count").alias(f"count_{step}"))

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select("lang", F.col("a").alias(first), F.col("b").alias(second), F.col("count").alias(f"count_{first}{second}"))

    # The most frequent longer phrase around each pair.
    around = triples.select("lang", "a", "b", "count").unionByName(triples.select("lang", F.col("b").alias("a"), F.col("c").alias("b"), "count"))
    around = around.groupBy("lang", "a", "b").agg(F.max("count").alias("longer"))
    two = (
        pairs.drop("word", "c").join(around, ["lang", "a", "b"], "left")
        .filter(F.coalesce(100 * F.col("longer") < PART_OF_LONGER * F.col("count"), F.lit(True)))
        .join(word("a"), ["lang", "a"]).join(word("b"), ["lang", "b"])
        .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("count").alias("a"), F.col("count_a").alias("l"), F.col("count_b").alias("r"))
        .withColumn("score", _score("a", "l", "r"))
    )
    three = (
        triples.drop("word").join(pair("a", "b"), ["lang", "a", "b"]).join(pair("b", "c"), ["lang", "b", "c"])
        .join(word("a"), ["lang", "a"]).join(word("b"), ["lang", "b"]).join(word("c"), ["lang", "c"])
    )
    cuts = [F.struct(_score("count", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, l, r in ((1, "count_a", "count_bc"), (2, "count_ab", "count_c"))]
    three = three.withColumn("cut", F.least(*cuts)).select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("count").alias("a"), "cut.l", "cut.r", "cut.score"
    )

    def first(frame: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return frame.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= shown)

    # Each share of a language sends no more than its own first phrases to the last ranking.
    ranked = first(first(two.unionByName(three).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "lang", "share"), "lang")
    return ranked.join(F.broadcast(n), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of ``documents`` whose words stick together most."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
