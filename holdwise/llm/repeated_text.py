"""Removal of long byte strings that already occur earlier in the corpus.

A suffix array of the corpus would put equal strings next to each other. Only the first 100
bytes of each suffix matter here, and they are ordered by a difference-cover scheme:

1. Triples of bytes get names, triples of names get names again, and so on up to 100 bytes.
2. Suffixes are sampled so that every 100-byte string holds a sample at a place that depends on its
   bytes alone; equal strings then meet at equal samples. Sampled suffixes are sorted by name, and
   those next to an equal one with equal surroundings are settled: all but the first are repeats.
3. Suffixes between samples are merged in only where equal samples have different surroundings.
   They are sorted by the names of their 100 bytes and each is compared with the one before it.

Names are fingerprints, so a task names the texts it reads and no global renumbering is needed.
Tasks exchange packed arrays dealt by name. Equal names of one task are settled before the
exchange, so a string that occurs everywhere puts one entry per task into its group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import words as w
from holdwise.llm.row_keys import ROW_KEY, packed, unpacked, with_row_keys
from holdwise.session import fresh_dir, shared_root

LENGTH = 100
_SAMPLE = 50
_REACH = LENGTH - _SAMPLE + 1
_MOST = _REACH
_FLUSH_ENTRIES = 1 << 18
_BROADCAST_BYTES = 48 << 20
_SAMPLES = np.dtype([("name", "u8"), ("around", "u8"), ("doc", "i8"), ("start", "i4"), ("count", "u1"), ("twice", "?")])
_STRINGS = np.dtype([("name", "u8"), ("check", "u4"), ("doc", "i8"), ("start", "i4")])
_SPANS = "doc long, start long, size long"


def _triple(names: np.ndarray, step: int) -> np.ndarray:
    """Names of three consecutive stretches of ``step`` bytes each."""
    size = max(len(names) - 2 * step, 0)
    two = w.mix(names[:size] * w.SALTS[0] + names[step:step + size])
    return w.mix(two * w.SALTS[0] + names[2 * step:2 * step + size])


def _names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all strings of 50 and of 100 bytes."""
    names = data.astype(np.uint64)
    for step in (1, 3, 9):
        names = _triple(names, step)

    def pair(size: int, part: np.ndarray, length: int) -> np.ndarray:
        """Two overlapping stretches of ``length`` bytes name one of ``size``."""
        count = max(len(data) - size + 1, 0)
        return w.mix(part[:count] * w.SALTS[1] + part[size - length:size - length + count])

    return pair(_SAMPLE, names, 27), pair(LENGTH, _triple(names, 27), 81)


def _checks(data: np.ndarray) -> np.ndarray:
    """Second, independent fingerprints of all strings of 100 bytes."""
    base = 0x9E3779B97F4A7C15
    power = np.full(len(data), base, np.uint64)
    back = np.full(len(data), pow(base, -1, 1 << 64), np.uint64)
    power[:1] = back[:1] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(power), dtype=np.uint64)])
    size = max(len(data) - LENGTH + 1, 0)
    return w.mix((total[LENGTH:LENGTH + size] - total[:size]) * np.cumprod(back)[:size]) >> np.uint64(32)


def _samples(data: np.ndarray, offsets: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Sampled suffixes of a block: each stands for the strings of 100 bytes whose least 50-byte name is its own."""
    short, long = _names(data)
    if not len(long):
        return np.zeros(0, _SAMPLES)
    least, width = short, 1
    while 2 * width <= _REACH:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    size, rest = len(long), least[_REACH - width:]
    # Where the least name comes twice in one string, the text may repeat itself at a short distance.
    twice = short[:size] == np.minimum(least[1:size + 1], rest[:size])
    least = np.minimum(least[:size], rest[:size])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(long)]
    at = np.flatnonzero(np.arange(LENGTH, LENGTH + len(long)) <= ends)
    if not len(at):
        return np.zeros(0, _SAMPLES)
    name = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (name[1:] != name[:-1]) | (np.diff(at) != 1)
    # Periodic text has one least name throughout; its stretches are cut, as two strings must span each.
    run = np.flatnonzero(new)
    new[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % _MOST == 0] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start, last = at[first], at[first + count - 1]
    doc = np.searchsorted(offsets, start, "right") - 1
    found = np.zeros(len(first), _SAMPLES)
    # The last bytes are dropped to save traffic; a chance match of names costs a comparison, no more.
    found["name"], found["count"] = name[first] & ~np.uint64(0xFFFF), count
    found["around"] = w.mix(long[start] * w.SALTS[0] + long[last] + count.astype(np.uint64))
    found["twice"] = np.logical_or.reduceat(twice[at], first)
    found["doc"], found["start"] = documents[doc], start - offsets[doc]
    return found


def _later(entries: np.ndarray, *same: str) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of ``same``, document and start; and whether each equals the one before it in ``same``."""
    entries = entries[np.lexsort([entries["start"], entries["doc"], *(entries[f] for f in reversed(same))])]
    repeats = np.zeros(len(entries), bool)
    if len(entries):
        repeats[1:] = np.logical_and.reduce([entries[f][1:] == entries[f][:-1] for f in same])
    return entries, repeats


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    columns = {"doc": doc, "start": start.astype(np.int64), "size": size.astype(np.int64), **more}
    return pa.RecordBatch.from_pydict({k: pa.array(np.ascontiguousarray(v)) for k, v in columns.items()})


def _planes(entries: np.ndarray) -> bytes:
    """Entries with their first bytes together, then their second, and so on, which compresses well."""
    return np.ascontiguousarray(entries).view(np.uint8).reshape(len(entries), -1).T.tobytes()


def _from_planes(data: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back; smaller than a checkpoint."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _exchange(source: DataFrame, make: Callable[[pa.RecordBatch], Iterator[np.ndarray]], kind: np.dtype, same: tuple[str, ...], settle: Callable[[np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Deal the entries that ``make`` finds by their name, and settle each bucket.

    Within a task, entries that equal an earlier one in ``same`` are repeats already; they travel
    apart, as spans, and only the first of them meets those of other tasks.
    """
    parts = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts

    def packed(entries: list[np.ndarray]) -> pa.RecordBatch:
        found, repeats = _later(np.concatenate(entries), *same)
        settled, found = found[repeats], found[~repeats]
        bucket = (w.mix(found["name"]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
        rows = [(i, _planes(x)) for i, x in enumerate(np.split(found[order], cuts)) if len(x)]
        # Settled entries go anywhere; spread them, from another bucket on each time.
        begin = int(settled["doc"][0]) + int(settled["start"][0]) if len(settled) else 0
        rows += [(-1 - (begin + i) % buckets, _planes(x)) for i, x in enumerate(np.array_split(settled, 1 + len(settled) // 50_000)) if len(x)]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "entries"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for entries in make(batch):
                waiting.append(entries)
                if sum(map(len, waiting)) >= _FLUSH_ENTRIES:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for batch in batches:
            for bucket, entries in zip(batch.column("bucket").to_pylist(), batch.column("entries").to_pylist(), strict=True):
                found[bucket < 0].append(_from_planes(entries, kind))
        for done, entries in found.items():
            if entries:
                yield settle(np.concatenate(entries), done)

    return source.mapInArrow(deal, "bucket int, entries binary").repartition(parts, "bucket").mapInArrow(meet, schema)


def _settle_samples(entries: np.ndarray, done: bool) -> pa.RecordBatch:
    """Spans of repeated surroundings, and open samples: equal names with different surroundings, or doubled ones."""
    if done:
        return _spans(entries["doc"], entries["start"], entries["count"].astype(np.int64) + LENGTH - 1, open=np.zeros(len(entries), bool))
    entries, repeats = _later(entries, "name", "around")
    first = entries["name"][~repeats]
    alike = np.zeros(len(first) + 1, bool)
    alike[1:-1] = first[1:] == first[:-1]
    unsure = np.zeros(len(entries), bool)
    unsure[~repeats] = alike[1:] | alike[:-1] | entries["twice"][~repeats]
    keep = repeats | unsure
    entries = entries[keep]
    return _spans(entries["doc"], entries["start"], entries["count"].astype(np.int64) + LENGTH - 1, open=unsure[keep])


def _settle_strings(entries: np.ndarray, done: bool) -> pa.RecordBatch:
    """Spans of all strings that equal an earlier one; neighbours are joined."""
    if not done:
        entries, repeats = _later(entries, "name", "check")
        entries = entries[repeats]
    entries = entries[np.lexsort([entries["start"], entries["doc"]])]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["doc"][1:] != entries["doc"][:-1]) | (np.diff(entries["start"]) > 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(entries))[1:] - 1
    return _spans(entries["doc"][first], entries["start"][first], entries["start"][last] - entries["start"][first] + LENGTH)


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("doc").alias(ROW_KEY)).agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))


def _with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document with its spans; they are broadcast only if measured to be small."""
    spans = _stored(spans, "spans")
    size = spans.agg(F.sum(F.size("starts") * 16 + 64)).first()[0] or 0
    return documents.join(F.broadcast(spans) if size <= _BROADCAST_BYTES else spans, ROW_KEY, how)


def _runs(spans: DataFrame) -> DataFrame:
    """Each document's spans joined to maximal runs."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("starts").to_pylist(), batch.column("sizes").to_pylist(), strict=True)
            runs = [_merged(starts, sizes) for starts, sizes in pairs]
            lists = [[[a for a, _ in r] for r in runs], [[b - a for a, b in r] for r in runs]]
            yield pa.RecordBatch.from_arrays([batch.column(ROW_KEY), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], [ROW_KEY, "starts", "sizes"])

    return _by_document(spans).mapInArrow(join, f"{ROW_KEY} long, starts array<long>, sizes array<long>")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans (doc, start, size in bytes) that cover every 100-byte string with an earlier equal one.

    ``documents`` has row keys, and doc is one of them. Earlier means in a row of smaller key, or
    in the same one before. Spans may overlap.
    """
    texts = documents.select(ROW_KEY, F.col("text").cast("string").alias("text"))

    def sample(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(ROW_KEY).to_numpy()
        for rows, data, offsets in w.blocks(batch):
            yield _samples(data, offsets, ids[rows])

    found = _exchange(texts, sample, _SAMPLES, ("name", "around"), _settle_samples, f"{_SPANS}, open boolean")
    found = _stored(found, "samples")

    def strings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(ROW_KEY).to_numpy()
        starts, sizes = batch.column("starts"), batch.column("sizes")
        for rows, data, offsets in w.blocks(batch):
            part = slice(rows.start, rows.stop)
            own = [len(x) for x in starts[part]]
            doc = np.repeat(np.arange(len(own)), own)
            start = starts[part].flatten().to_numpy()
            count = sizes[part].flatten().to_numpy() - LENGTH + 1
            doc, inside = np.repeat(doc, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(start, count) + inside
            at = offsets[doc] + start
            entries = np.zeros(len(at), _STRINGS)
            entries["name"], entries["check"] = _names(data)[1][at], _checks(data)[at]
            entries["doc"], entries["start"] = ids[rows][doc], start
            yield entries

    unsure = _with_spans(texts, _by_document(found.filter("open")), "inner")
    merged = _exchange(unsure, strings, _STRINGS, ("name", "check"), _settle_strings, _SPANS)
    return found.filter("not open").drop("open").unionByName(merged)


def _merged(starts: list[int], sizes: list[int]) -> list[tuple[int, int]]:
    """Maximal runs (start, end) of a document's spans, in order."""
    runs: list[tuple[int, int]] = []
    for start, size in sorted(zip(starts, sizes, strict=True)):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], start + size))
        else:
            runs.append((start, start + size))
    return runs


def _rest(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with little text, so that few texts at a time are held as Python strings."""
    for rows, _, _ in w.blocks(batch):
        yield batch.slice(rows.start, rows.stop - rows.start)


def _whole_characters(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``runs`` without the characters that they cover only in part."""
    inner = []
    for start, end in runs:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end < len(text) and end > start and text[end] & 0xC0 == 0x80:
            end -= 1
        if end > start:
            inner.append((start, end))
    return inner


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, with every repeated string cut from the texts; whole characters only.

    doc_id must be an integer. Of rows that share one, the first keeps its text; the others count as
    later than every other row, as do rows without an id. Null and empty texts stay as they are; texts
    of under 100 bytes repeat nothing, and an empty table stays empty. Other columns may have any names.
    """
    shared_root(documents.sparkSession)
    rows = packed(documents)
    keyed, names = with_row_keys(rows), rows.columns
    joined = _with_spans(keyed, _runs(repeated_spans(keyed)), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                texts = part.column("text").to_pylist()
                for i, (starts, sizes) in enumerate(zip(part.column("starts").to_pylist(), part.column("sizes").to_pylist(), strict=True)):
                    if starts:
                        text = texts[i].encode()
                        texts[i] = _rest(text, _whole_characters(text, _merged(starts, sizes))).decode()
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    return unpacked(joined.select(*names, "starts", "sizes").mapInArrow(cut, rows.schema), documents.columns)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Bytes, removed bytes and runs, and the checksum of what stays, for every row."""
    shared_root(documents.sparkSession)
    keyed = with_row_keys(documents.select("doc_id", "text"))
    joined = _with_spans(keyed, _runs(repeated_spans(keyed)), "left")

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            rows = []
            for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "sizes")), strict=True):
                full, runs = (text or "").encode(), _merged(starts or [], sizes or [])
                rows.append((len(full), sum(b - a for a, b in runs), len(runs), hashlib.sha256(_rest(full, runs)).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "starts", "sizes").mapInArrow(
        report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every text of ``documents`` repeats from earlier ones."""
    return repeat_report(spark.read.parquet(f"{folder}/documents.parquet"))
