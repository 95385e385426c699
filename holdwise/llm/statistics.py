"""Per-document text statistics, shared by quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import words as w

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars_all",
    "n_distinct_words", "n_digits", "n_upper", "n_punctuation", "n_long_words", "n_ends", "n_distinct_pairs",
)
WINDOW_WORDS = 8


_SYMBOL, _DIGIT, _CAPITAL, _PUNCTUATION, _END, _CHARACTER = (np.uint8(1 << i) for i in range(6))
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in (
    (_SYMBOL, b"#*$%&|<>"),
    (_DIGIT, b"0123456789"),
    (_CAPITAL, bytes(range(ord("A"), ord("Z") + 1))),
    (_PUNCTUATION, b".,;:!?'\"()-"),
    (_END, b".!?"),
    (_CHARACTER, bytes(b for b in range(256) if b & 0xC0 != 0x80)),
):
    _KINDS[list(_bytes)] |= _kind


def block_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for every document of a block."""
    n = len(offsets) - 1
    starts, lengths, doc = w.words(data, offsets)
    hashes = w.span_hash(data, starts, lengths)
    count = lambda documents: np.bincount(documents, minlength=n).astype(np.int64)
    kinds = _KINDS[data]
    total = lambda kind: w.per_document((kinds & kind) != 0, offsets)
    characters = np.zeros(len(data) + 1, np.int32)
    np.cumsum((kinds & _CHARACTER) != 0, out=characters[1:], dtype=np.int32)
    in_word = characters[starts + lengths] - characters[starts]

    gram, at = w.ngrams(hashes, doc, WINDOW_WORDS)
    at = at[w.repeated(w.within(gram, doc[at], n)[0])]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0

    pair, at = w.ngrams(hashes, doc, 2)

    cuts = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], cuts + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    first_word = np.searchsorted(starts, line_starts)
    worded = np.append(starts, len(data))[first_word] < line_ends
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    size = line_ends - line_starts
    size -= data[line_ends - 1] == 10 if len(size) else 0
    line_doc = np.searchsorted(offsets, line_starts, "right") - 1
    lines = count(line_doc)
    return {
        "n_words": count(doc),
        "word_chars": np.bincount(doc, in_word, n).astype(np.int64),
        "n_symbols": total(_SYMBOL),
        "n_dup_lines": lines - w.distinct(w.span_hash(data, line_starts, size), line_doc, n),
        "n_repeat_words": np.bincount(doc, covered, n).astype(np.int64),
        "n_lines": lines,
        "n_chars_all": np.diff(characters[offsets]).astype(np.int64),
        "n_distinct_words": w.distinct(hashes, doc, n),
        "n_digits": total(_DIGIT),
        "n_upper": total(_CAPITAL),
        "n_punctuation": total(_PUNCTUATION),
        "n_long_words": np.bincount(doc, in_word > 15, n).astype(np.int64),
        "n_ends": total(_END),
        "n_distinct_pairs": w.distinct(pair, doc[at], n),
    }


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the counts of :data:`COUNTS`, over the whole text.

    A null or empty text has zeros everywhere; other columns are ignored; rows that
    repeat are counted each for itself.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.blocks(batch):
                found = block_counts(data, offsets)
                ids = batch.column("id")[rows.start:rows.stop]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c]) for c in COUNTS)], ["id", *COUNTS])

    schema = ", ".join([f"id {kind}", *(f"{c} long" for c in COUNTS)])
    narrow = documents.select(documents[id_column].alias("id"), documents[text].cast("string").alias("text"))
    return narrow.mapInArrow(count, schema).withColumnRenamed("id", id_column)
