"""Repeated text against a brute-force search over every 100-byte string."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from holdwise.llm import repeated_text
from holdwise.llm import words as w


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        runs = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def check(spark, texts, partitions=3):
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(partitions)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_text.repeat_report(frame).collect()}
    assert found == brute_force(texts)


def test_made_up_edge_cases(spark):
    rng = random.Random(7)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared, line = prose(300), prose(120)
    texts = {
        5: prose(400) + shared, 1: shared[:99], 2: shared[:100], 3: prose(50) + shared[20:250] + prose(50),
        4: shared + shared, 6: "", 7: None, 8: "a" * 1000, 9: "b" + "a" * 150, 10: "ab" * 400, 11: "ba" * 80,
        12: shared[:150] + "!" + shared[150:], -3: shared[100:230],
    }
    texts |= {20 + i: prose(80) + line + prose(80) for i in range(40)}
    texts |= {70 + i: texts[4] for i in range(5)}
    check(spark, texts)
    check(spark, texts, partitions=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, name):
    rows = spark.read.parquet(str(data_root / name / "documents.parquet")).select("doc_id", "text").dropDuplicates(["doc_id"]).collect()
    check(spark, {r.doc_id: r.text for r in rows})


def test_cut_keeps_columns_and_whole_characters(spark):
    text = "é" * 200
    rows = [(1, "en", text), (2, "fr", "x" + text + "y"), (3, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in repeated_text.cut_repeats(frame).collect()}
    assert found[2].lang == "fr" and found[2].text == "xy" and found[3].text is None
    assert set(found[1].text) == {"é"}


def test_the_first_of_rows_with_one_id_keeps_its_text(spark):
    rng = random.Random(5)
    text, other, lost = ("".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(3))
    rows = [(1, text), (1, text), (1, other), (2, text), (2**63 - 1, other), (None, lost), (None, lost), (3, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    cut = [(r.doc_id, r.text) for r in repeated_text.cut_repeats(frame).collect()]
    assert sorted(i or 0 for i, _ in cut) == sorted(i or 0 for i, _ in rows)
    assert sorted(t for _, t in cut if t) == sorted([text, other, lost, "short"])
    assert sum(r.n_removed for r in repeated_text.repeat_report(frame).collect()) == 4 * 300


def test_empty_table(spark):
    assert repeated_text.repeat_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_texts_are_held_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1_000), "text": [None] + ["x" * 2_000] * 999})
    parts = list(repeated_text._parts(batch))
    assert pa.Table.from_batches(parts).combine_chunks().equals(pa.Table.from_batches([batch]))
    assert max(part.num_rows for part in parts) <= w.BLOCK_BYTES // 2_000 + 1
