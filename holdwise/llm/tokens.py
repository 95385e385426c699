"""Token ids of whole texts from a published word-level BPE vocabulary, at corpus speed.

The vocabulary drops white space, so a text's ids are those of its words in turn, and each
different word is tokenized once per task. Words of Latin letters, digits and ASCII signs go
through a byte-pair merger built from the same file; all others through the file's own
tokenizer, whose normalisation rules then apply in full.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from holdwise.llm import words as w

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_500_000
_WORD_END = "\x01"  # not among the characters of plain words
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")


def default_folder() -> str:
    """The tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of the words of whole blocks of documents, with a bounded cache of words seen."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        alphabet, ranks = _byte_alphabet(), {}
        for token, rank in model["vocab"].items():
            body = token.removesuffix("</w>")
            if all(c in alphabet for c in body):
                ranks[bytes(alphabet[c] for c in body) + _WORD_END.encode() * (body != token)] = rank
        # A space ends a word of a joined list; the vocabulary has no token for it that a text could give.
        self.gap = ranks[b" "]
        self.merge = tiktoken.Encoding("words", pat_str=rf"[^{_WORD_END} ]+{_WORD_END}| ", mergeable_ranks=ranks, special_tokens={})
        self.reset()

    def reset(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def plain_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many plain words, end to end, and each word's number of ids."""
        marked = _PIECES.sub(rf"\g<0>{_WORD_END}", " ".join(texts).lower())
        ids = np.array(self.merge.encode_ordinary(marked), np.uint32)
        gaps = np.flatnonzero(ids == self.gap)
        ends = np.append(gaps, len(ids))
        return np.delete(ids, gaps), np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        plain = np.fromiter((_PLAIN.fullmatch(t) is not None for t in texts), bool, len(texts))
        size, parts = np.zeros(len(texts), np.int64), []
        if plain.any():
            ids, size[plain] = self.plain_words([t for t, p in zip(texts, plain, strict=True) if p])
            parts.append(ids)
        others = [e.ids for e in self.exact.encode_batch([texts[i] for i in np.flatnonzero(~plain)], add_special_tokens=False)]
        size[~plain] = [len(x) for x in others]
        parts += [np.array(x, np.uint32) for x in others]
        start = np.zeros(len(texts), np.int64)
        for chosen in (plain, ~plain):
            start[chosen] = np.cumsum(size[chosen]) - size[chosen]
        start[~plain] += size[plain].sum()
        start += len(self.ids)
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.size = (
            np.insert(old, at, new) for old, new in ((self.known, hashes), (self.start, start), (self.size, size))
        )
        self.ids = np.concatenate([self.ids, *parts])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of documents, and each document's offsets into them."""
        starts, lengths, doc = w.words(data, offsets)
        hashes = w.span_hash(data, starts, lengths)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.reset()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            raw, chosen = data.tobytes(), first[new]
            self._learn(distinct[new], [raw[s:s + n].decode() for s, n in zip(starts[chosen].tolist(), lengths[chosen].tolist(), strict=True)])
            at = np.searchsorted(self.known, distinct)
        size = self.size[at][inverse]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.start[at][inverse] - (ends - size), size)]
        counts = np.bincount(doc, size, len(offsets) - 1).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(counts)])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process and file."""
    return WordTokenizer(path)
