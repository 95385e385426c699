"""Packing of documents into training sequences of several context lengths.

Every document is tokenized whole. Full windows of the longest context are cut off first;
what is left of a document is routed to the shortest context tier that holds it. Each tier
packs its documents into windows of its own size, fills the gaps with whole documents of
shorter tiers, and closes the last gap with a cut piece, so windows are full. Windows are
then dealt into step groups of nearly equal token counts.

Packing runs inside the scan's tasks and shuffles nothing. A task holds a bounded buffer of
tokens, and a retried task makes the same sequences again, since a partition of files has the
same rows each time. What a task has left at its end is cut at powers of two.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import tokens
from holdwise.llm import words as w

CONTEXTS = (512, 1024, 2048, 4096)
END_OF_DOCUMENT = 2
BUFFER_WINDOWS = 64
STEP_GROUPS = 8
SCHEMA = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, step_group long"
)


@dataclass
class Piece:
    """Consecutive token ids of one document; ``start`` counts the document's ids before them."""

    document: object
    start: int
    ids: np.ndarray
    total: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.document, self.start, self.ids[:at], self.total),
            Piece(self.document, self.start + at, self.ids[at:], self.total),
        )


@dataclass
class TierPacker:
    """Packs pieces into full windows; ``contexts`` are ascending powers of two."""

    contexts: tuple[int, ...] = CONTEXTS
    waiting: list[list[Piece]] = field(default_factory=list)
    tokens: int = 0

    def __post_init__(self) -> None:
        self.waiting = [[] for _ in self.contexts]

    def _route(self, piece: Piece) -> None:
        self.waiting[int(np.searchsorted(self.contexts, len(piece.ids)))].append(piece)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document; its full windows of the longest context come out at once."""
        while len(piece.ids) >= self.contexts[-1]:
            window, piece = piece.split(self.contexts[-1])
            yield [window]
        if len(piece.ids):
            self.tokens += len(piece.ids)
            self._route(piece)

    def _window(self, size: int, tier: int) -> list[Piece]:
        """A full window from this tier and shorter ones, which must hold enough tokens."""
        window, gap = [], size
        for queue in self.waiting[tier::-1]:
            while queue and len(queue[-1].ids) <= gap:
                window.append(queue.pop())
                gap -= len(window[-1].ids)
        if gap:
            piece, rest = next(q for q in self.waiting if q).pop().split(gap)
            window.append(piece)
            self._route(rest)
        self.tokens -= size
        return window

    def flush(self, last: bool = False, cut: bool = False) -> Iterator[list[Piece]]:
        """Pack what waits, longest tier first; at the ``last`` call, leave nothing.

        With ``cut``, gaps are also filled with cut documents of the same tier, so less than a
        window of each tier stays.
        """
        for tier in range(len(self.contexts) - 1, -1, -1):
            size = self.contexts[tier]
            while cut and self.waiting[tier] and sum(len(p.ids) for q in self.waiting[:tier + 1] for p in q[-size:]) >= size:
                yield self._window(size, tier)
            while self.waiting[tier] and sum(len(p.ids) for q in self.waiting[:tier] for p in q[-size:]) + len(self.waiting[tier][-1].ids) >= size:
                yield self._window(size, tier)
        top = len(self.contexts) - 1
        size = self.contexts[-1]
        while last and self.tokens:
            while size > self.tokens:
                size //= 2
            yield self._window(size, top)


def pack_documents(documents: DataFrame, tokenizer: str, contexts: tuple[int, ...] = CONTEXTS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of all documents in packed sequences, one row per piece.

    ``documents`` has doc_id and text; other columns are ignored. A null or empty text is just
    the ``end`` id, which follows every document; repeated rows are packed each for itself.
    ``ids`` are little-endian unsigned 32-bit token ids; sequences are no longer than the last
    of ``contexts``, and full or as long as a power of two, so none needs padding.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = tokens.word_tokenizer(tokenizer), TierPacker(contexts)
        first = TaskContext.get().partitionId() << 32
        sequence = group = first

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence, group
            columns: list[list] = [[] for _ in range(9)]
            loads = [(0, group + i) for i in range(STEP_GROUPS)]
            group += STEP_GROUPS
            for window in sorted(windows, key=lambda x: -sum(len(p.ids) for p in x)):
                size, offset = sum(len(p.ids) for p in window), 0
                load, step = heapq.heappop(loads)
                heapq.heappush(loads, (load + size, step))
                for p in window:
                    row = (p.document, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total, sequence, offset, size, step)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(p.ids)
                sequence += 1
            types = [documents_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
            names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        windows: list[list[Piece]] = []
        documents_type = pa.int64()
        for batch in batches:
            documents_type = batch.schema.field("doc_id").type
            for part, data, offsets in w.blocks(batch):
                ids, at = words.encode(data, offsets)
                for i, document in enumerate(batch.column("doc_id")[part.start:part.stop].to_pylist()):
                    own = np.append(ids[at[i]:at[i + 1]], np.uint32(end))
                    windows += packer.add(Piece(document, 0, own, len(own)))
                    if packer.tokens >= BUFFER_WINDOWS * contexts[-1] or len(windows) >= BUFFER_WINDOWS:
                        windows += packer.flush()
                        if packer.tokens >= BUFFER_WINDOWS * contexts[-1] // 2:
                            windows += packer.flush(cut=True)
                        yield rows(windows)
                        windows = []
        windows += packer.flush(last=True)
        if windows:
            yield rows(windows)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, f"doc_id {kind}, {SCHEMA}")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of ``documents`` lies in the packed sequences, with a checksum of each piece."""
    path = os.path.join(tokens.default_folder(), tokens.VOCABULARY)
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_tokens", "step_group",
    )
