"""Ranked search against scores of all documents computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from holdwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(documents, queries, best):
    bags = [(i, Counter(terms(t))) for i, t in documents]
    bags = [(i, b) for i, b in bags if b]
    count, length = len(bags), sum(b.total() for _, b in bags)
    out = []
    for item, text in set(queries):
        scores = []
        for i, bag in bags:
            m, score = 25 + 75 * bag.total() * count // length, 0
            for t in terms(text):
                df = sum(t in b for _, b in bags)
                if bag[t]:
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            if score:
                scores.append((-score, 1 << 70 if i is None else i, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:best])]
    return sorted(out, key=repr)


def test_ranks_equal_those_of_all_scores(spark):
    rng = random.Random(2)
    vocabulary = [f"t{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]
    documents = [(i, " ".join(rng.choices(vocabulary, common, k=rng.randrange(1, 40)))) for i in range(400)]
    documents += [(None, "T1, t59! été"), (None, None), (7, ""), (401, "--"), (402, documents[3][1]), (402, documents[3][1]), (403, "Été É" + " t50" * 3000)]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(30)]
    queries += [(1, "été t1 T1 t1"), (None, "t2 t3"), (2, None), (3, "nowhere"), queries[0], queries[0]]
    rng.shuffle(documents)
    frame = spark.createDataFrame([(*d, "x", "y") for d in documents], "doc_id long, text string, doc string, query string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for parts, best in ((1, 10), (5, 3)):
        found = ranked_search.best_documents(frame.repartition(parts), asked, best).collect()
        assert sorted(map(tuple, found), key=repr) == expected(documents, queries, best)


def test_query_blocks_hold_every_query_once(spark):
    asked = spark.createDataFrame([(i, f"word{i} " * 9) for i in range(50)], "item_id long, text string")
    blocks = list(ranked_search.query_blocks(asked, limit=1000))
    assert len(blocks) > 1 and sorted(i for b in blocks for i in b.items) == list(range(50))


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    assert ranked_search.best_documents(none, one).count() == ranked_search.best_documents(one, none).count() == 0
