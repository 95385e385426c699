"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size; the
shards take turns claiming their next free slot until none is left. Shards then hold equally
many slots, and adding or removing one moves few documents. The table has a fixed size
whatever the corpus, so it is broadcast and every placement is one lookup.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so every step visits all slots
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """Number of the shard that owns each slot. ``size`` must be prime and not below the shard count."""
    if not 0 < len(set(shards)) == len(shards) <= size or any(size % i == 0 for i in range(2, int(size**0.5) + 1)):
        raise ValueError("shards must be different, at least one, and no more than a prime table size")
    number = lambda name, salt: int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest(), "big")
    slot = [number(s, b"offset") % size for s in shards]
    step = [number(s, b"skip") % (size - 1) + 1 for s in shards]
    owner, free = [-1] * size, size
    while free:
        for i in range(len(shards)):
            while owner[slot[i]] >= 0:
                slot[i] = (slot[i] + step[i]) % size
            owner[slot[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place(documents: DataFrame, shards: tuple[str, ...] = SHARDS, size: int = TABLE_SIZE, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of its ``key``.

    Rows of one key share a shard; a null key counts as a key of its own. Existing columns
    named slot or shard are replaced. All other columns pass through unread.
    """
    spark = documents.sparkSession
    # The owners travel as one JSON constant: the table is made by the JVM, with no row-wise transfer.
    owners = F.from_json(F.lit(str(lookup_table(shards, size))), "array<int>")
    names = F.from_json(F.lit(str(list(shards)).replace("'", '"')), "array<string>")
    table = (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner") + 1).alias("shard"))
    )
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return documents.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def shard_manifest(placed: DataFrame) -> DataFrame:
    """Documents on each shard, to see the balance before writing."""
    return placed.groupBy("shard").agg(F.count("*").alias("documents"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed documents as one Parquet folder per shard; ``path`` must be new."""
    placed.drop("slot").write.partitionBy("shard").parquet(path)


def sharded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every row of ``documents``."""
    placed = place(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "source", "slot", "shard")
