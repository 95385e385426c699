"""The live report against the batch one, with both tables arriving in pieces and in any order."""

from __future__ import annotations

import re
from holdwise.streaming.live_report import live_household_report
from holdwise.streaming.sinks import BucketedLog


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    log = BucketedLog(str(tmp_path / "log"), spark.range(0).schema, "id", buckets=16)
    for batch in range(3):
        log.write(spark.range(batch * 40, batch * 40 + 40), batch)
    log.write(spark.range(80, 120), 2)
    assert log.read(spark).count() == 120
    read = log.read(spark, spark.range(5, 6))
    assert [r.id for r in read.collect()] == [5]
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", read._jdf.queryExecution().executedPlan().toString())


def test_a_large_batch_shares_its_buckets_among_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("holdwise.streaming.sinks.FILE_ROWS", 100)
    log = BucketedLog(str(tmp_path / "log"), spark.range(0).schema, "id", buckets=2)
    for _ in range(2):
        log.write(spark.range(2_000), 0, expected=2_000)
    assert sorted(r.id for r in log.read(spark).collect()) == list(range(2_000))
    sizes = [spark.read.parquet(str(p)).count() for p in (tmp_path / "log").rglob("*.parquet")]
    assert len(sizes) > 4 and max(sizes) < 1_000
