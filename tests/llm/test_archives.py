"""Archives: an exact round trip, also where payloads hold record starts and files are split."""

from __future__ import annotations

import hashlib

import pytest

from holdwise.llm import archives
from holdwise.session import fresh_dir


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_round_trip_with_record_starts_inside_payloads(spark, small_splits):
    # Made-up pages; some payloads quote whole archive records, true lengths included.
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["", None, "plain é", inner * 3, "x" * 99, "WARC/1.0\r\n" * 5, f"<p>{inner}{'y' * 900}WARC/1.0\r\n", "z" * 100, "z" * 100, "x" * 99]
    texts += [f"page {i} " + "long " * (i % 50) for i in range(60)] + ["z" * 100, "\r\n\r\nWARC/1.0\r\nContent-Length: 9999999\r\n\r\n"]
    rows = [(i, None if i == 3 else f"http://a.example/{i} b\n", t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    path = fresh_dir(spark, "archive-test")
    archives.write_archives(pages, path)
    found = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for i, _, text in rows:
        record, full = found[f"<urn:page:{i}>"], (text or "").encode()
        revisit = i in (8, 70)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("<urn:page:7>" if revisit else None)
        assert bytes(record.payload) == (b"" if revisit else full)
        assert record.payload_bytes == len(full)
        assert record.payload_digest == "sha256:" + hashlib.sha256(full).hexdigest()


def test_empty_table_gives_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = fresh_dir(spark, "archive-test")
    archives.write_archives(pages, path)
    assert archives.read_archives(spark, path).count() == 0


def test_pages_without_an_id_and_with_several_payloads_come_back(spark):
    # Made-up pages: null ids between others, and an id with a copy of another page and a payload of its own.
    copied, own = "c" * 200, "o" * 300
    rows = [(1, copied), (None, "n" * 150), (2, copied), (2, own), (None, copied), (None, None), (3, "last")]
    folder = fresh_dir(spark, "pages-test")
    pages = spark.createDataFrame([(i, None, t) for i, t in rows], "page_id long, url string, html string")
    pages.coalesce(1).write.parquet(f"{folder}/pages.parquet")
    found = archives.archived_pages(spark, folder).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(((r.page_id, r.payload_digest) for r in found), key=key) == sorted(((i, digest(t)) for i, t in rows), key=key)
    assert [(r.page_id, r.payload_digest, r.refers_to) for r in found if r.record_type == "revisit"] == [(2, digest(copied), 1)]


def test_every_page_comes_back(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    found = archives.archived_pages(spark, small).collect()
    assert {r.page_id: r.payload_digest for r in found} == {i: hashlib.sha256(h).hexdigest() for i, h in pages.items()}
    assert len(found) == len(pages)
