"""How common fingerprints are over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 16
PARTS = 16


def bucket_of(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - BITS)).astype(np.int64)


def frequency_ranks(frame: DataFrame, fingerprints: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """For each of 2^16 buckets of 64-bit fingerprints, how many fall into it, on a logarithmic scale of 0 to 255.

    Every task counts all its rows into one table, and the tables are added up before they reach
    the driver, so its share is the same however large the corpus is.
    """
    width = (1 << BITS) // PARTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for found in fingerprints(batch):
                total += np.bincount(bucket_of(found), minlength=1 << BITS)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": [x.tobytes() for x in total.reshape(PARTS, width)]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    table = np.zeros((PARTS, width), np.int64)
    for row in frame.mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect():
        table[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(np.log2(table.ravel() + 1) * 4, 255).astype(np.uint8)
