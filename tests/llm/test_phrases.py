"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from holdwise.llm import phrases


def expected(rows, least, shown):
    counts: dict = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) > len(p) and c >= least and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in f.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:shown])]
    return sorted(out)


def test_phrases_equal_those_of_all_counts(spark):
    rng = random.Random(4)
    vocabulary = [*"abcdefgh", "New", "York", "city", "été", "中文", "\x01"]
    rows = [(None, "New York city! " * 30), ("en", None), ("en", ""), ("xx", " .\n"), ("de", "a b " * 2000), ("de", "é" * 3000)]
    for _ in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randrange(50)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + "New York city"))
    rows += rows[:9]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, part int, word string")
    for parts, shown in ((1, 2000), (6, 15)):
        found = phrases.collocations(frame.repartition(parts), shown=shown).collect()
        assert sorted(map(tuple, found)) == expected(rows, 10, shown)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
