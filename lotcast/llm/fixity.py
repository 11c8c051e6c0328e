"""Fixity audit of WARC archives: hash trees over records, compared between replicas.

The records of an archive are hashed, ranges of its offsets hash the records that start
in them, and wider ranges hash ``FANOUT`` narrower ones, up to one root. Equal roots prove
equal archives. Where roots differ, the audit follows only the ranges that differ, down to
the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.storage import store

RECORDS_PER_ARCHIVE = 1000
RANGE_BYTES, FANOUT = 1 << 18, 16


def archive_records(pages: DataFrame, records_per_archive: int = RECORDS_PER_ARCHIVE) -> DataFrame:
    """``(archive, offset, page_id, record)``: pages as WARC response records in archives.

    ``page_id`` numbers choose the archive and the order in it; repeated ids stand together
    and null ids come first in archive 0. A null page has an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: %s\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n",
        F.coalesce("url", F.lit("")),
        F.sha2(payload, 256),
        F.octet_length(payload),
    )
    records = pages.select(
        F.floor(F.coalesce("page_id", F.lit(0)) / records_per_archive).alias("archive"),
        "page_id",
        F.concat(header.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("record").cast("long")
    return records.select("archive", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of the tree: place, length and SHA-256 of every record, stored once."""
    return store(
        records.select("archive", "offset", "page_id", F.octet_length("record").alias("length"), F.sha2("record", 256).alias("hash"))
    )


def _ranges(children: DataFrame, place: str, width: int) -> DataFrame:
    """Hash the ordered children of every range of ``width`` places."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "hash")))
    text = F.array_join(F.transform(ordered, lambda c: F.concat_ws(":", c["place"], c["hash"])), ",")
    return children.groupBy("archive", F.floor(F.col(place) / width).alias("node")).agg(F.sha2(text, 256).alias("hash"))


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Range hashes ``(archive, node, hash)`` from the narrowest level to the widest."""
    tree = [store(_ranges(leaves, "offset", RANGE_BYTES))]
    for _ in range(levels - 1):
        tree.append(store(_ranges(tree[-1], "node", FANOUT)))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    theirs = theirs.withColumnRenamed("hash", "their_hash")
    return ours.join(theirs, keys, "full").where(~F.col("hash").eqNullSafe(F.col("their_hash")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """``(archive, offset, page_id, finding)`` for every record that differs between two copies.

    ``finding`` is ``damaged`` (other bytes in the same place), ``missing`` (only in the
    primary) or ``extra`` (only in the replica). A record that moved is missing in one
    place and extra in another. Two equal copies, or two empty ones, give no rows.
    """
    copies = [record_hashes(primary), record_hashes(replica)]
    end = max(copy.agg(F.max("offset")).first()[0] or 0 for copy in copies)
    levels = 1
    while end >= RANGE_BYTES * FANOUT ** (levels - 1):
        levels += 1
    ours, theirs = (hash_tree(copy, levels) for copy in copies)
    suspects = _differing(ours[-1], theirs[-1], ["archive", "node"]).select("archive", "node")
    for level in range(levels - 2, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [
            tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "semi")
            for tree in (ours, theirs)
        ]
        suspects = store(_differing(below[0].drop("parent"), below[1].drop("parent"), ["archive", "node"]).select("archive", "node"))
    inside = [
        copy.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "node"], "semi").drop("node")
        for copy in copies
    ]
    theirs = inside[1].select("archive", "offset", F.col("page_id").alias("their_page"), "hash")
    finding = F.when(F.col("their_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("damaged")
    return _differing(inside[0], theirs, ["archive", "offset"]).select(
        "archive", "offset", F.coalesce("page_id", "their_page").alias("page_id"), finding.alias("finding")
    )
