"""Web archives: write pages as WARC records, read archives back through verified record chains.

Writing. Records are lines of text to Spark's own writer, with the record separator as line end,
so tasks write standard uncompressed archives to any store. Of pages with one payload the first
is stored; the others become revisit records that refer to it.

Reading. Files are cut into splits, and a payload may itself contain the bytes that start a
record. So tasks emit every place where a record could start, with the offset of the successor
that its length declares. Chains of candidates are then followed from each file's start by
pointer jumping, and only candidates on them are records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.operators.dimensions import checked_broadcast
from holdwise.session import fresh_dir, shared_root

MAGIC = b"WARC/1.0\r\n"
SMALLEST_REVISITED = 100
UNDATED = "1970-01-01T00:00:00Z"
_FIELDS = {
    "record_type": b"WARC-Type",
    "record_id": b"WARC-Record-ID",
    "uri": b"WARC-Target-URI",
    "refers_to": b"WARC-Refers-To",
    "payload_digest": b"WARC-Payload-Digest",
}
_RECORD = ", ".join([*(f"{name} string" for name in _FIELDS), "payload_bytes long", "payload binary"])


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, date: str = UNDATED) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below the new folder ``path``.

    Of equal payloads of at least 100 bytes, that of the smallest page_id is a response record and
    the others revisit it. A null html is an empty payload; a null url leaves the target out; white
    space in a url is percent-encoded. Rows that repeat a page_id are written once each, whatever
    their payloads. Pages with a null page_id share a record id without a number and are stored whole.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    digests = sized.select("page_id", "digest", F.octet_length("html").alias("size"))
    large = digests.filter(F.col("size") >= SMALLEST_REVISITED)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    revisits = (
        large.join(firsts, "digest").filter(F.col("page_id") != F.col("first_id"))
        .select("page_id", "digest", "first_id").distinct().checkpoint()
    )
    marked = sized.join(checked_broadcast(revisits), ["page_id", "digest"], "left")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))
    revisit = F.col("first_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    kept = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC.decode()),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        F.coalesce(_line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        F.when(revisit, _line("WARC-Refers-To", name(F.col("first_id")))).otherwise(""),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.octet_length(http) + F.octet_length(kept)).cast("string")),
        F.lit("\r\n"), http, kept,
    )
    marked.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _length(segment: bytes) -> int | None:
    """Bytes from after a record's magic to its end, as declared; None if no header can be read."""
    head = segment.find(b"\r\n\r\n")
    declared = re.search(rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", segment[:max(head, 0)])
    return head + 4 + int(declared[1]) + 4 if declared else None


def _record(segment: bytes) -> tuple:
    """The values of :data:`_RECORD` in the bytes after a record's magic."""
    head = segment.find(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in segment[:head].split(b"\r\n"))}
    body = segment[head + 4:_length(segment) - 4]
    size = None
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        http, _, body = body.partition(b"\r\n\r\n")
        if declared := re.search(rb"(?im)^Content-Length:[ \t]*(\d{1,18})", http):
            size = int(declared[1])
    values = [fields[f.lower()].decode("utf-8", "replace") if f.lower() in fields else None for f in _FIELDS.values()]
    return *values, len(body) if size is None else size, body


def _columns(records: list[tuple]) -> list[pa.Array]:
    columns = list(zip(*records, strict=True)) or [()] * (len(_FIELDS) + 2)
    return [pa.array(c, t) for c, t in zip(columns, [pa.string()] * len(_FIELDS) + [pa.int64(), pa.binary()], strict=True)]


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch between two magics: its place in its split, the declared length, and the record if whole.

    ``run`` numbers stretches of a split whose declared ends meet the next one's start.
    """
    lines = spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"),
    )

    names = ["file", "split", "place", "end", "run", "step", "whole", *_FIELDS, "payload_bytes", "payload"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place, run, meets = None, 0, 0, None
        for batch in batches:
            rows, records = [], []
            for key, segment in zip(zip(batch.column("file").to_pylist(), batch.column("split").to_pylist(), strict=True), batch.column("value").to_pylist(), strict=True):
                if key != split:
                    split, place, run, meets = key, 0, 0, None
                if place != meets:
                    run = place
                length = _length(segment)
                whole = length is not None and length <= len(segment)
                end = place + len(segment) + len(MAGIC)
                rows.append((*key, place, end, run, None if length is None else length + len(MAGIC), whole))
                records.append(_record(segment) if whole else (None,) * len(_FIELDS) + (None, segment))
                meets = None if length is None else place + length + len(MAGIC)
                place = end
            types = [pa.string(), *[pa.int64()] * 5, pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*columns, *_columns(records)], names)

    return lines.mapInArrow(scan, f"file string, split long, place long, end long, run long, step long, whole boolean, {_RECORD}")


def _reachable(links: DataFrame) -> DataFrame:
    """Rows of ``links`` (file, at, next, run) on the chain from each file's first record.

    Runs already are chains, so only jumps between runs remain. With each round the reached set
    takes one more jump of doubled length; the rounds are the logarithm of the runs in a file.
    """
    ends = links.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = ends.join(links.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", F.col("at").alias("entry"))
    jumps = jumps.checkpoint()
    reached = links.filter(F.col("at") == len(MAGIC)).select("file", "run", F.col("at").alias("entry")).checkpoint()
    while True:
        step = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        more = step.join(reached, ["file", "run"], "left_anti").distinct().checkpoint()
        if more.isEmpty():
            return links.join(reached, ["file", "run"]).filter(F.col("at") >= F.col("entry")).drop("entry")
        reached = reached.unionByName(more).checkpoint()
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("far"), F.col("entry").alias("far_entry"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "run", F.col("far").alias("to"), F.col("far_entry").alias("entry")).checkpoint()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives below ``path``, with its payload.

    Returns the record's type, ids, target and digest as written, payload_bytes (as declared by a
    revisit, which has no payload of its own) and payload. Bytes that no chain from a file's start
    reaches are part of a payload or damaged, and give no record. An archive without records is empty.
    """
    shared_root(spark)
    found = _candidates(spark, path)
    slim = found.select("file", "split", "place", "end", "run", "step", "whole").checkpoint()
    # Where a split's first stretch lies in its file follows from the lengths of the splits before it.
    sizes = slim.groupBy("file", "split").agg(F.max("end").alias("size"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    placed = slim.join(base, ["file", "split"]).withColumn("at", F.col("base") + F.col("place"))
    number = F.struct(F.col("base"), F.col("run"))
    links = placed.select("file", "at", (F.col("at") + F.col("step")).alias("next"), number.alias("run"), "split", "place", "whole")
    records = _reachable(links).checkpoint()

    false_starts = slim.select("file", "split", "place").join(records, ["file", "split", "place"], "left_anti")
    cut = records.filter(~F.col("whole")).select("file", "split", "place")
    others = false_starts.unionByName(cut).checkpoint()
    plain = found.join(checked_broadcast(others), ["file", "split", "place"], "left_anti").select(*_FIELDS, "payload_bytes", "payload")
    if cut.isEmpty():
        return plain

    # A payload with magics inside lies in several stretches: put them together again.
    starts = records.filter(~F.col("whole")).select("file", F.col("at").alias("start"), F.col("next").alias("stop"))
    parts = placed.join(starts, "file").filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("stop")))
    parts = parts.select("file", "split", "place", "at", "start").checkpoint()
    raw = spark.read.option("lineSep", MAGIC.decode()).text(path)
    return plain.unionByName(_joined(_stretches(raw).join(checked_broadcast(parts), ["file", "split", "place"])))


def _stretches(lines: DataFrame) -> DataFrame:
    """The raw bytes of every stretch with its place in its split."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place = None, 0
        for batch in batches:
            places = []
            for file, start, segment in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "segment")), strict=True):
                if (file, start) != split:
                    split, place = (file, start), 0
                places.append(place)
                place += len(segment) + len(MAGIC)
            yield batch.append_column("place", pa.array(places, pa.int64()))

    named = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("segment"),
    )
    return named.mapInArrow(scan, "file string, split long, segment binary, place long")


def _joined(parts: DataFrame) -> DataFrame:
    """Records whose payload holds magics, from their stretches; a group is one record."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [_record(MAGIC.join(p["segment"] for p in row)) for row in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays(_columns(records), [*_FIELDS, "payload_bytes", "payload"])

    whole = parts.groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("at", "segment"))).alias("parts"))
    return whole.select("parts").mapInArrow(parse, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and describe each page's record."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    stored = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", stored.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )
