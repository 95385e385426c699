"""Packing, tokens, similarity join, decontamination, chats, sharding and rollups on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from holdwise.llm import conversations, decontamination, discriminant, packing, sharding, similarity_join, token_rollups, tokens
from holdwise.llm import words as w
from holdwise.session import fresh_dir

PATH = os.path.join(tokens.default_folder(), tokens.VOCABULARY)


@pytest.fixture(scope="module")
def exact():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_own(exact):
    texts = ["Don't stop, it's 12 o'clock!", "", "ÉCOLE Straße ſ İ ı", "x y z á Σας", "<|endoftext|> \x01 a\x1cb", "中文 テスト 😀😀", "a" * 300]
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    ids, at = tokens.WordTokenizer(PATH).encode(np.frombuffer(b"".join(data), np.uint8), offsets)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [exact(t) for t in texts]


def test_packed_pieces_make_whole_documents_and_full_sequences(spark, data_root, exact):
    folder = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packing.packed_corpus(spark, folder).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096 and at & (at - 1) == 0
    by_document: dict = {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
    assert by_document.keys() == texts.keys()
    for i in list(texts)[:100]:
        ids, at = np.array([*exact(texts[i]), 2], "<u4"), 0
        for r in sorted(by_document[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 60)])
def test_similarity_join_matches_all_pairs(spark, n, percent):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefgh"), 40)) for _ in range(6)]
    texts = ["", None, "One two", "one TWO", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.integers(0, 3)):
                words[rng.integers(len(words))] = "x"
            texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_components(frame, n, percent).collect()}

    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("texts", [[], [None, "", " \n"], ["a b c d e f", "u v w x y z", "a b c d e f"]])
def test_similarity_join_without_candidates(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similarity_join.similar_components(frame).collect()}
    assert found == {i: i if not (t or "").strip() else texts.index(t) for i, t in enumerate(texts)}


def test_one_row_stays_of_repeated_rows_and_other_texts_of_their_id(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    frame = spark.createDataFrame([(1, "en", text), (1, "en", text), (1, "en", other), (2, "fr", text + " end")], "doc_id long, lang string, text string")
    kept = similarity_join.one_of_each(frame)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "en", other), (1, "en", text)]


def test_reordered_passages_are_found_and_others_not(spark):
    word = lambda i: f"w{i}"
    passage = " ".join(map(word, range(40)))
    halves = " ".join(map(word, range(20, 40))) + " between " + " ".join(map(word, range(20)))
    texts = [f"Before. {passage.upper()}, after", halves, " ".join(map(word, range(12))), None, " ".join(map(word, range(39, -1, -1)))]
    documents = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.coverage, r.tiles) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {0: (7, 1.0, 1), 1: (7, 1.0, 2)}
    assert [r.doc_id for r in decontamination.drop_contaminated(documents, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.find_leaks(documents, benchmark.filter("false")).count() == 0


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(c, i, *t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other <|im_end|>"), (5, 1, "assistant", "other <|im_end|>"), (None, 0, "user", "lost")]
    rows += [(6, i, "user", f"turn {i}") for i in range(600)] + [(7, i, "user", f"turn {i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.part): r for r in conversations.render_conversations(frame).collect()}
    assert found.keys() == {(2, 0), (5, 0), (6, 0), (6, 1), (6, 2)}
    assert found[2, 0].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert found[5, 0].n_turns == 2 and found[5, 0].text.count("<|im_end|>") == 2
    assert sum(r.n_turns for k, r in found.items() if k[0] == 6) == 600


def test_shards_are_balanced_and_few_documents_move(spark):
    names = tuple("abcdefgh")
    table, fewer = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True))
    assert moved <= 0.25 * len(table)
    frame = spark.createDataFrame([(None, "x"), (1, "y"), (1, "z")], "doc_id long, shard string")
    rows = sharding.place(frame, names, 5003).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 5000)


def test_rollup_totals_survive_repeated_commits(spark):
    change = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, old_tokens long, new_tokens long")
    rollup = token_rollups.TokenRollup(spark, fresh_dir(spark, "rollup-test"))
    rollup.commit("1", change(("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "fr", "v1", None, 7)))
    for _ in range(2):
        rollup.commit("2/x", change(("a", "en", "v1", 10, 12), (None, "fr", "v1", 7, None), ("a", "en", "v1", None, None)))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, 17)]


def test_token_counts_equal_the_tokenizers_own(spark, small, exact):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.limit(50).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_rollups.token_counts(documents, PATH).collect()}
    assert all(counts[i] == len(exact(t)) for i, t in texts.items())


def test_blocks_hold_whole_documents():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "", "defgh", "i"]})
    found = [(rows.start, rows.stop, data.tobytes(), offsets.tolist()) for rows, data, offsets in w.blocks(batch, limit=4)]
    assert found == [(0, 3, b"abc", [0, 3, 3, 3]), (3, 4, b"defgh", [0, 5]), (4, 5, b"i", [0, 1])]


def test_short_passages_and_scripts_without_spaces_are_found(spark):
    chinese = "今天的天气非常好我们一起去公园散步吧"
    texts = ["So: what is dark matter? Nobody knows", "dark matter is what", f"前言{chinese}。后记", chinese[::-1], "yes"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "What is dark matter?"), (2, chinese), (3, "Yes")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == {(0, 1), (2, 2)}


def test_documents_of_one_tier_do_not_pile_up():
    packer, most, windows = packing.TierPacker(), 0, []
    limit = packing.BUFFER_WINDOWS * packing.CONTEXTS[-1]
    for i in range(2000):
        size = 2100 + i * 37 % 1900
        windows += packer.add(packing.Piece(i, 0, np.full(size, i, np.uint32), size))
        most = max(most, packer.tokens)
        if packer.tokens >= limit:
            windows += packer.flush()
            windows += packer.flush(cut=True)
            assert packer.tokens < 2 * packing.CONTEXTS[-1]
    windows += packer.flush(last=True)
    assert most < limit + packing.CONTEXTS[-1]
    assert sum(len(p.ids) for x in windows for p in x) == sum(2100 + i * 37 % 1900 for i in range(2000))


def test_tiles_equal_those_found_word_by_word():
    def brute(text: list, passage: list, least: int) -> int:
        """Words covered when the longest common free run is marked again and again."""
        used_text, used_passage, covered = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for p in range(len(passage)):
                for t in range(len(text)):
                    n = 0
                    while p + n < len(passage) and t + n < len(text) and text[t + n] == passage[p + n] and t + n not in used_text and p + n not in used_passage:
                        n += 1
                    best = max(best, (n, -p, -t))
            n, p, t = best[0], -best[1], -best[2]
            if n < least:
                return covered
            used_text |= set(range(t, t + n))
            used_passage |= set(range(p, p + n))
            covered += n

    rng = np.random.default_rng(5)
    for _ in range(150):
        passages = [rng.choice(list("aab"), rng.integers(5, 25)).tolist() for _ in range(2)]
        texts = [rng.choice(list("aab"), rng.integers(0, 40)).tolist() for _ in range(3)]
        index = decontamination.PassageIndex.build([0, 1], [" ".join(p) for p in passages])
        data = [" ".join(t).encode() for t in texts]
        offsets = np.cumsum([0, *map(len, data)])
        flat = np.frombuffer(b"".join(data), np.uint8)
        starts, lengths, doc = w.words(flat, offsets)
        found = {(r, i): round(share * len(passages[i])) for r, i, share, _ in index.leaks(w.span_hash(flat, starts, lengths), doc, 0.01)}
        expected = {(r, i): brute(t, p, decontamination.SEED_WORDS) for r, t in enumerate(texts) for i, p in enumerate(passages)}
        assert found == {k: n for k, n in expected.items() if n}


def test_a_word_repeated_a_million_times_is_handled_in_little_memory():
    import tracemalloc

    index = decontamination.PassageIndex.build([1], [" ".join(["0"] * 60)])
    hashes = np.repeat(index.words[:1], 1_000_000)
    tracemalloc.start()
    assert list(index.leaks(hashes, np.zeros(len(hashes), np.int64), 0.6)) == [(0, 0, 1.0, 1)]
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()


def test_empty_tables_have_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert discriminant.quality_scores(documents, labels, F.lit(False)).isEmpty()
    assert conversations.render_conversations(chats).isEmpty()
    assert sharding.place(documents, ("a", "b"), 101).isEmpty()
    assert token_rollups.TokenRollup(spark, fresh_dir(spark, "unused-rollup")).totals().isEmpty()
    one = spark.createDataFrame([(1, "some text")], documents.schema)
    assert [r.score for r in discriminant.quality_scores(one, labels, F.lit(False)).collect()] == [0.5]


def test_token_totals_count_each_text_once(spark, data_root, exact):
    for name in ("sf0.001", "odd"):
        folder = str(data_root / name)
        firsts: dict = {}
        for r in sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id):
            firsts.setdefault(r.text or "", r)
        expected: dict = {}
        for text, r in firsts.items():
            n, total = expected.get((r.source, r.lang), (0, 0))
            expected[r.source, r.lang] = n + 1, total + len(exact(text))
        assert {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollups.corpus_token_totals(spark, folder).collect()} == expected


def test_similarity_join_broadcasts_only_short_tables(spark):
    hinted = lambda rows: "ResolvedHint" in similarity_join._small(spark.range(rows), rows)._jdf.queryExecution().analyzed().toString()
    assert hinted(1_000) and not hinted(300_000)


def test_index_entries_move_once(spark):
    entries = spark.createDataFrame([(7, 1, 9, 0), (7, 2, 9, 1), (8, 1, 9, 1)], "token long, id long, size int, position int")
    shared = similarity_join._shared_entries(entries)
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.token, r.id) for r in shared.collect()} == {(7, 1), (7, 2)}
