"""Text statistics against plain Python, and both quality operators against labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdwise.llm import discriminant, statistics, weak_supervision
from holdwise.llm import words as w

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple:
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered), len(set(words))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é#\n\t\r.A1"), max_size=120), min_size=1, max_size=6))
def test_statistics_match_plain_python(texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    found = statistics.block_counts(np.frombuffer(b"".join(data), np.uint8), offsets)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words")
    for i, text in enumerate(texts):
        assert tuple(int(found[n][i]) for n in names) == plain_counts(text)


def test_long_words_have_fingerprints_of_their_own():
    data = np.frombuffer(b"a" * 600 + b"a" * 600 + b"b" + b"a" * 599, np.uint8)
    h = w.span_hash(data, np.array([0, 600, 1200]), np.array([600, 600, 600]))
    assert h[0] == h[1] != h[2]


def test_rules_reject_junk_and_keep_prose(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = weak_supervision.corpus_quality(spark, folder).join(labels, "doc_id").select("base_failed", "kept", labels.quality.alias("label")).collect()
    assert not any(r.kept and r.base_failed for r in rows)
    judged = [r for r in rows if not r.base_failed]
    assert all(r.kept for r in judged if r.label == 1)
    junk = [r.kept for r in judged if r.label == 0]
    assert sum(junk) <= 0.2 * len(junk)


@pytest.mark.parametrize("rule", range(7))
def test_a_rule_that_misfires_on_a_third_of_clean_rows_rejects_none(rule):
    # Made-up votes: clean rows, a third of them with one bad vote, and two kinds of junk.
    clean, junk, other = np.ones(7, int), np.array([-1, -1, -1, 1, 1, 1, 1]), np.array([1, 1, 1, -1, -1, -1, 1])
    misfired = np.where(np.arange(7) == rule, -1, clean)
    kinds = np.array([0, 0, 0, 1, 1, 1, 1])
    good = weak_supervision.fit_votes(np.stack([clean, misfired, junk, other]), np.array([6000, 3000, 600, 100]), kinds)
    assert (good[:2] > 0.9).all() and (good[2:] < 0.1).all()


def test_clean_text_with_many_prices_is_kept(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id", "left")
    # Made-up prices: every sixth word of a third of the clean texts gets a currency sign.
    priced = (F.col("quality") == 1) & (F.col("doc_id") % 3 == 0)
    text = F.when(priced, F.regexp_replace("text", r"((?:\S+\s+){5})(\S)", "$1\\$$2")).otherwise(F.col("text"))
    found = weak_supervision.quality_verdicts(documents.select("doc_id", text.alias("text"))).filter("not base_failed")
    rows = found.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").select("label", "kept", "n_symbols").collect()
    assert sum(r.label == 1 and r.n_symbols > 0 for r in rows) > 50
    assert all(r.kept for r in rows if r.label == 1)
    assert not any(r.kept for r in rows if r.label == 0)


def test_votes_of_an_empty_corpus():
    votes = np.array([[1, 1], [-1, 0]])
    assert np.isfinite(weak_supervision.fit_votes(votes, np.zeros(2))).all()


def test_verdicts_of_odd_rows(spark):
    # Made-up rows: nulls, repeats, an extra column with the name of a result.
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, "word " * 30, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = weak_supervision.quality_verdicts(frame).select("doc_id", "n_words", "kept").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in found) == [(0, 30, False), (1, 0, False), (2, 0, False), (2, 0, False)]
    assert weak_supervision.quality_verdicts(frame.filter("false")).count() == 0


def test_classifier_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = discriminant.corpus_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
