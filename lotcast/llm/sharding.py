"""Shards of bounded size by extendible hashing.

Every row has a string of hash bits. The directory maps prefixes of those bits to shards:
a prefix whose rows fit the byte limit is one shard, and only a prefix that is too large
is split on its next bit. Adding rows therefore splits single shards and moves no others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.storage import store

SHARD_BYTES = 8 << 20
HASH_BITS = 128
# Bits that one round of the directory looks beyond the depth of evenly filled shards.
SPARE_BITS = 4


def hash_bits(key: Column, row: Column) -> Column:
    """128 bits: 64 from the key, then 64 from the row, which part rows that share a key."""
    return F.concat(*[F.lpad(F.bin(F.xxhash64(c, F.lit(i))), 64, "0") for i, c in enumerate((key, row))])


def _settle(cells: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """Shortest prefix of each cell that fits the limit, null where even the cell is too large."""
    prefixes = cells.select("cell", "bytes", "n", F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("bits"))
    prefixes = prefixes.withColumn("prefix", F.expr("left(cell, bits)"))
    sizes = prefixes.groupBy("prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    fitting = sizes.where((F.col("bytes") <= limit) | (F.col("n") == 1)).select("prefix")
    found = prefixes.join(fitting, "prefix").groupBy("cell").agg(F.min(F.struct("bits", "prefix")).alias("shard"))
    return cells.select("cell").join(found, "cell", "left").select("cell", F.col("shard.prefix").alias("found"))


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, shard)`` of every row; ``shard`` is a string of hash bits.

    The texts of a shard take at most ``max_bytes`` in UTF-8; a longer text is a shard of
    its own. Null texts take no bytes. Rows that repeat a ``doc_id``, and rows without
    one, stay together while they fit and are parted by their place in the input if not.
    A table that fits whole is one shard, named by the empty string.
    """
    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = store(rows.withColumn("hash", hash_bits(F.col("doc_id"), F.monotonically_increasing_id())))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, depth = 0, math.ceil(math.log2(max(total / max_bytes, 1))) + SPARE_BITS
    settled, open_rows = None, rows
    while True:
        depth = min(depth, HASH_BITS)
        keyed = open_rows.withColumn("cell", F.expr(f"left(hash, {depth})"))
        cells = keyed.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        directory = store(_settle(cells, known, depth, max_bytes))
        placed = keyed.join(directory, "cell")
        done = placed.where("found is not null").select("doc_id", "n_bytes", F.col("found").alias("shard"))
        settled = done if settled is None else settled.union(done)
        if directory.where("found is null").isEmpty() or depth == HASH_BITS:
            return settled
        open_rows = placed.where("found is null").select("doc_id", "n_bytes", "hash")
        known, depth = depth + 1, depth + 2 * SPARE_BITS
