"""Removal of word windows that an earlier document already has, by super-k-mer partitioning.

Windows of 13 words are compared. Sending each on its own would move every word 13 times, so
consecutive windows that share a minimiser, the rarest pair of words in them, travel together as
one packed string to that pair's bucket. Equal windows have equal minimisers and so meet there,
where sorting finds the first document of each window. A string holds 64-bit fingerprints of its
windows; as it has six or seven of them on average, its words would take twice the space.

A common passage is no hot bucket: the rarest pair decides, so windows that reach into different
surroundings go to different buckets, and windows within the passage are equal strings, of which
each batch of documents sends only the first. The others are settled on the spot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import sketches
from holdwise.llm import words as w
from holdwise.operators.dimensions import checked_broadcast

WINDOW = 13
# A row without an id comes after all others.
NO_ID = (1 << 63) - 1
SPANS = "doc long, content long, first int, last int"
PACKED = f"minimiser int, packed binary, {SPANS}"


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Fingerprints of each word with the next."""
    return w.mix(hashes[:-1] * w.SALTS[0] + hashes[1:])


def _joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, as bytes, and where each word starts there."""
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths + 1)
    out = np.append(data, np.uint8(0x20))[np.minimum(source, len(data))]
    out[at[1:] - 1] = 0x20
    return out, at


def _covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any of the spans ``first`` to ``last``."""
    steps = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _super_kmers(window: int, ranks: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed windows with their minimisers; rows without windows are spans that are settled already."""
    for batch in batches:
        ids, contents = (batch.column(c).to_numpy() for c in ("doc", "content"))
        for rows, data, offsets in w.blocks(batch, limit=4 * w.BLOCK_BYTES):
            starts, lengths, doc = w.words(data, offsets)
            hashes = w.span_hash(data, starts, lengths)
            names, at = w.ngrams(hashes, doc, window)
            if not len(at):
                continue
            pairs = _pairs(hashes)
            key = (ranks[sketches.bucket_of(pairs)].astype(np.uint64) << np.uint64(56)) | (pairs >> np.uint64(8))
            least = np.lib.stride_tricks.sliding_window_view(key, window - 1).min(axis=1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (least[1:] != least[:-1])
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(at))
            first, last = at[begin], at[end - 1] + window

            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(names * w.SALTS[0]), dtype=np.uint64)])
            string = w.mix((sums[end] - sums[begin]) * w.SALTS[1] + names[begin])
            own = ids[rows][doc[first]]
            order = np.lexsort((own, string))
            group = np.concatenate([[0], np.cumsum(string[order][1:] != string[order][:-1])])
            later = np.zeros(len(first), bool)
            later[order] = own[order] > own[order][np.searchsorted(group, group)]

            word = np.searchsorted(doc, np.arange(len(offsets)))
            sent, view = np.flatnonzero(~later), names.tobytes()
            packed = [view[8 * a:8 * b] for a, b in zip(begin[sent].tolist(), end[sent].tolist(), strict=True)]
            covered = _covered(first[later], last[later], len(starts))
            breaks = word[1:-1][(word[1:-1] > 0) & (word[1:-1] < len(starts))]
            a, b = _runs(covered)
            # A run may go on into the next document.
            a, b = np.union1d(a, breaks[covered[breaks]]), np.union1d(b, breaks[covered[breaks - 1]])
            for bucket, strings, x, y in (
                (w.mix(least[begin[sent]]), pa.array(packed, pa.binary()), first[sent], last[sent]),
                (w.mix(hashes[a]), pa.nulls(len(a), pa.binary()), a, b),
            ):
                owner = doc[x]
                yield pa.RecordBatch.from_pydict({
                    "minimiser": bucket.astype(np.uint32).view(np.int32), "packed": strings,
                    "doc": ids[rows][owner], "content": contents[rows][owner],
                    "first": (x - word[owner]).astype(np.int32), "last": (y - word[owner]).astype(np.int32),
                })


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by minimiser, cut anew so that no minimiser's rows lie in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("minimiser").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (waiting and waiting[-1].column("minimiser")[-1].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)


def _later_windows(window: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each bucket's windows that a smaller document has as well, and the settled ones."""
    for batch in _whole_buckets(batches):
        settled = batch.column("packed").is_null()
        yield batch.filter(settled).select(["doc", "content", "first", "last"])
        batch = batch.filter(pc.invert(settled))
        if not len(batch):
            continue
        ids, packed = batch.column("doc").to_numpy(), batch.column("packed")
        names = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
        row = np.repeat(np.arange(len(ids)), pc.binary_length(packed).to_numpy() // 8)
        own = ids[row]
        order = np.lexsort((own, names))
        group = np.concatenate([[0], np.cumsum(names[order][1:] != names[order][:-1])])
        later = np.zeros(len(names), bool)
        later[order] = own[order] > own[order][np.searchsorted(group, group)]
        # Runs of later windows, each within its string.
        new = np.ones(len(names), bool)
        new[1:] = row[1:] != row[:-1]
        a = np.flatnonzero(later & (new | ~np.append(False, later[:-1])))
        b = np.flatnonzero(later & (np.append(new[1:], True) | ~np.append(later[1:], False)))
        owner = row[a]
        begin = batch.column("first").to_numpy()[owner] - np.flatnonzero(new)[owner]
        yield pa.RecordBatch.from_pydict({
            "doc": ids[owner], "content": batch.column("content").to_numpy()[owner],
            "first": (begin + a).astype(np.int32), "last": (begin + b + window).astype(np.int32),
        })


def _merged_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's spans with those that touch or overlap made one, as neighbouring strings leave many."""
    for batch in batches:
        lists = batch.column("spans")
        flat = lists.flatten()
        above = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32
        first, last = (np.sort(flat.field(c).to_numpy() + above) for c in ("first", "last"))
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] > last[:-1]) | (first[1:] >> 32 != first[:-1] >> 32)
        first, last = first[new], last[np.append(new[1:], True)[:len(last)]]
        ends = [pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (first, last)]
        offsets = pa.array(np.searchsorted(first >> 32, np.arange(len(lists) + 1)).astype(np.int32))
        merged = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(ends, ["first", "last"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("content"), merged], ["doc", "content", "spans"])


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words that lie in a window which also starts in a document with a smaller id.

    ``documents`` has doc (its id) and text. Returns doc, content (the text's fingerprint) and an
    array of spans, each with the number of its first word and of the word after it.
    """
    spark = documents.sparkSession
    keyed = documents.select("doc", F.xxhash64("text").alias("content"), "text")

    def pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in w.blocks(batch):
            starts, lengths, _ = w.words(data, offsets)
            yield _pairs(w.span_hash(data, starts, lengths))

    ranks = spark.sparkContext.broadcast(sketches.frequency_ranks(documents.select("text"), pairs))
    packed = keyed.mapInArrow(lambda batches: _super_kmers(window, ranks.value, batches), PACKED)
    dealt = packed.repartition("minimiser").sortWithinPartitions("minimiser")
    found = dealt.mapInArrow(lambda batches: _later_windows(window, batches), SPANS)
    lists = found.groupBy("doc", "content").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return lists.mapInArrow(_merged_spans, "doc long, content long, spans array<struct<first: int, last: int>>")


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, one space between them) of every row.

    Words are runs of characters other than ASCII white space. A word goes if any window of
    ``window`` words around it also starts in a document with a smaller doc_id (an integer), judged
    on the texts as they came. Rows that share an id never remove each other's words; rows without
    an id come after all others. Null, empty and shorter texts lose nothing, an empty table gives
    an empty result, and other columns are ignored.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    texts = documents.select("doc_id", order, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = checked_broadcast(repeated_spans(texts.select("doc", "text"), window).checkpoint())
    joined = texts.withColumn("content", F.xxhash64("text")).join(spans, ["doc", "content"], "left")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.blocks(batch):
                starts, lengths, doc = w.words(data, offsets)
                word = np.searchsorted(doc, np.arange(len(offsets)))
                lists = batch.column("spans")[rows.start:rows.stop]
                owner = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
                flat = lists.flatten()
                first, last = (flat.field(c).to_numpy() + word[owner] for c in ("first", "last"))
                gone = _covered(first, last, len(starts))
                text, at = _joined(data, starts[~gone], lengths[~gone])
                kept = np.searchsorted(np.flatnonzero(~gone), word)
                view = text.tobytes()
                texts = [view[at[a]:max(at[a], at[b] - 1)].decode() for a, b in zip(kept[:-1], kept[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows.start:rows.stop], "n_words": np.diff(word), "n_removed": np.diff(word) - np.diff(kept), "kept": texts,
                })

    return joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def corpus_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` repeat an earlier one's, and a digest of the rest."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
