"""Repeated word windows against a comparison of all windows."""

from __future__ import annotations

import random
import re

from holdwise.llm import repeated_windows


def expected(rows, window=13):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    order = [1 << 70 if i is None else i for i, _ in rows]
    first: dict = {}
    for i, ws in zip(order, words):
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (doc, _), i, ws in zip(rows, order, words):
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((doc, len(ws), len(gone), " ".join(x for k, x in enumerate(ws) if k not in gone)))
    return sorted(out, key=repr)


def test_matches_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(12)] + ["é", "中文", "the", "the", "the"]
    passage = rng.choices(vocabulary, k=40)
    rows = [(None, " ".join(passage)), (None, None), (7, ""), (8, " \n "), (9, "a " * 500), (10, "a\t" * 30 + "b"), (11, "x" * 5000 + " y" * 14)]
    for i in range(20, 140):
        words = rng.choices(vocabulary, k=rng.randrange(60))
        at = rng.randrange(len(words) + 1)
        a, b = sorted((rng.randrange(41), rng.randrange(41)))
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words[:at] + passage[a:b] + words[at:])))
    rows += [(30, rows[-1][1]), (30, rows[-1][1]), (31, " ".join(passage)), (200, rows[40][1])]
    rng.shuffle(rows)
    # A further column with a name that the operator uses itself.
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string")
    for parts in (1, 7):
        found = repeated_windows.without_repeats(frame.repartition(parts)).collect()
        assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_windows.without_repeats(frame).count() == 0
