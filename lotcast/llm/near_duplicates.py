"""Near-duplicate documents by BagMinHash signatures, bands and exact verification.

A text is the multiset of its five-word shingles. BagMinHash draws, for every shingle,
random points in time from Poisson processes laid over its weight range; a signature
keeps the earliest point in each place. Two texts agree in a place with a probability
equal to their weighted Jaccard similarity. Texts that agree with others in a band of
places are candidates; groups grow around central ones first, and an exact search by
rare shingles then joins whatever candidates are left apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.components import connected_components
from lotcast.llm.storage import shuffled, store
from lotcast.llm.text_blocks import hash_words, mix, shingles, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
PLACES = BANDS * BAND_ROWS
# Central texts that the first round elects in each bucket, and their growth per round.
SEATS, SEAT_GROWTH = 4, 4
# Entries of the table that tells frequent shingles from rare ones.
FREQUENCY_SLOTS = 1 << 20
# Bits of a shingle's hash; the bits above hold the row, so that one sort groups both.
HASH_BITS = np.uint64(44)


def weighted_shingles(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes per row, their rows and how often each occurs."""
    hashes, rows = shingles(hash_words(block), SHINGLE_WORDS)
    keys = np.sort((rows.astype(np.uint64) << HASH_BITS) | (hashes >> (np.uint64(64) - HASH_BITS)))
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(np.append(firsts, len(keys)))
    return keys[firsts] & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), (keys[firsts] >> HASH_BITS).astype(np.int64), weights


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """``n_rows x PLACES`` earliest times; rows without shingles stay infinite.

    Weight is discretised in units and split at powers of two: level 0 is the first unit
    and level ``k`` covers ``[2**(k-1), 2**k)``. Each level has its own Poisson process,
    whose rate is its width. A point falls on one place and on one unit of its level, and
    counts only if the shingle's weight reaches that unit. So equal weights share all their
    points and larger weights only add to them. Points are drawn in order of time up to a
    limit by which all places are usually taken; rows that still miss one go on with twice
    the limit.
    """
    times = np.full((n_rows, PLACES), np.inf)
    total = np.bincount(rows, weights, n_rows)
    limit = PLACES * (np.log(PLACES) + 4) / np.maximum(total, 1)
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    seeds = mix(hashes[owner] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    floors = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    owner_rows, reaches = rows[owner], weights[owner]
    chosen = np.arange(len(owner))
    while len(chosen):
        _draw_points(times, limit, owner_rows[chosen], seeds[chosen], floors[chosen], reaches[chosen])
        missing = np.isinf(times).any(axis=1)
        limit *= 2
        chosen = chosen[missing[owner_rows[chosen]]]
    return times


def _draw_points(times, limit, row, state, floor, reach) -> None:
    """Keep the earliest point of each place, over all points up to each row's ``limit``.

    One hash gives a point its waiting time (upper bits) and its place (lower bits).
    """
    width = np.maximum(floor, 1.0)
    at = np.zeros(len(row))
    flat = times.reshape(-1)
    while len(row):
        at = at - np.log(_uniform(state)) / width
        going = at <= limit[row]
        row, state, floor, reach, width, at = (x[going] for x in (row, state, floor, reach, width, at))
        place = row * PLACES + ((state & np.uint64(0x7FF)) % np.uint64(PLACES)).astype(np.int64)
        graded = np.flatnonzero(floor)
        drawn = at
        if len(graded):
            unit = floor[graded] + np.floor(_uniform(mix(state[graded] + np.uint64(1))) * width[graded])
            drawn = at.copy()
            drawn[graded[unit >= reach[graded]]] = np.inf
        np.minimum.at(flat, place, drawn)
        state = mix(state + np.uint64(2))


def band_keys(texts: pa.Array) -> pa.Array:
    """One hash per band for every text; null for a text without words."""
    keys, valid = [], []
    factors = (np.arange(BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(3)) * np.uint64(0x9E3779B97F4A7C15)
    for block in text_blocks(texts):
        times = bag_signatures(*weighted_shingles(block), block.rows)
        valid.append(np.isfinite(times[:, 0]))
        parts = mix(times.view(np.uint64)).reshape(block.rows, BANDS, BAND_ROWS)
        keys.append(mix((parts * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)))
    if not keys:
        return pa.array([], pa.list_(pa.int64()))
    flat = pa.array(np.concatenate(keys).view(np.int64).reshape(-1))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat)
    return pa.compute.if_else(pa.array(np.concatenate(valid)), lists, pa.scalar(None, lists.type))


def shingle_sets(texts: pa.Array) -> pa.Array:
    """Shingles of every text as 32-bit hashes in which each repeat of a shingle counts anew."""
    values, sizes = [], []
    for block in text_blocks(texts):
        hashes, rows, weights = weighted_shingles(block)
        owner = np.repeat(np.arange(len(hashes)), weights)
        repeat = np.arange(len(owner)) - np.repeat(np.cumsum(weights) - weights, weights)
        values.append((mix(hashes[owner] + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(rows[owner], minlength=block.rows))
    if not values:
        return pa.array([], pa.list_(pa.int32()))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values)))


def text_digest(text: Column) -> Column:
    """128-bit digest that stands for a text. A null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def shingle_table(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """``(digest, shingles)`` of the texts whose digest is in ``digests``, one row for each."""
    text = F.coalesce("text", F.lit(""))
    chosen = documents.select(text_digest(text).alias("digest"), text.alias("text")).join(shuffled(digests), "digest", "semi")
    sets = F.arrow_udf(shingle_sets, "array<int>")(F.lower("text"))
    return chosen.select("digest", sets.alias("shingles")).groupBy("digest").agg(F.first("shingles").alias("shingles"))


def verify(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs (a, b)`` whose exact multiset similarity reaches ``similarity``."""
    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(shuffled(left), "a").join(shuffled(right), "b").withColumn("common", common)
    return compared.where(
        F.col("common") >= similarity * (F.size("of_a") + F.size("of_b") - F.col("common"))
    ).select("a", "b")


def rare_shingles(sets: pa.Array, counts: np.ndarray, similarity: float) -> pa.Array:
    """The rarest shingles of every set, so many that two similar sets have one in common.

    Sets that reach ``similarity`` share at least that part of each. If all sets are sorted
    alike, the shingles before that part cannot all be missing from the other set.
    """
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    values = sets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    values = values[np.lexsort((values, counts[values % FREQUENCY_SLOTS], rows))]
    place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[rows]
    first = np.minimum(sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1, sizes)
    offsets = np.concatenate([[0], np.cumsum(first)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[place < first[rows]]))


def link_groups(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links of ``sets`` between texts that ``links`` leave in different groups.

    Texts of one group are never paired, so a large group costs one comparison for each of
    its texts and each text outside that shares a rare shingle with it.
    """
    slot = F.pmod("shingle", F.lit(FREQUENCY_SLOTS)).alias("slot")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(column: pa.Array) -> pa.Array:
        return rare_shingles(column, shared.value, similarity)

    groups = connected_components(links).withColumnRenamed("node", "digest")
    rare = sets.select("digest", F.size("shingles").alias("size"), F.arrow_udf(rarest, "array<int>")("shingles").alias("rare"))
    rare = rare.join(shuffled(groups), "digest", "left").withColumn("group", F.coalesce("component", "digest"))
    places = store(rare.select("digest", "size", "group", F.explode("rare").alias("shingle")))
    between = places.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    places = store(places.join(shuffled(between.select("shingle")), "shingle", "semi"))
    of_a, of_b = (places.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "digest", "size")]) for side in "ab")
    meeting = of_a.select("shingle", "group_a").distinct().join(shuffled(of_b.select("shingle", "group_b").distinct()), "shingle")
    pairs = meeting.where("group_a < group_b")
    pairs = pairs.join(shuffled(of_a), ["shingle", "group_a"]).join(shuffled(of_b), ["shingle", "group_b"])
    pairs = pairs.where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b"))
    return store(verify(pairs.select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")).distinct(), sets, similarity))


def link_buckets(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links that join all similar texts in the buckets (``band, key, digest``).

    Pairing all members of a bucket would grow with the square of a group of near copies.
    Instead each bucket elects up to ``SEATS`` central texts, those whose other buckets are
    fullest, and every member is compared with them. Members that match one leave the
    bucket; the others elect again among themselves, more each time, until no bucket has
    two members left or a round finds no link. Similar texts that no round has compared are
    then found by their rare shingles.
    """
    bucket = ["band", "key"]
    sizes = members.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(shuffled(sizes), bucket)
    central = shared.groupBy("digest").agg(F.sum("size").alias("centrality"))
    left = store(shared.drop("size").join(shuffled(central), "digest"))
    links, seats = None, SEATS
    while True:
        seat = F.pmod(F.xxhash64("digest"), F.lit(seats)).alias("seat")
        elected = left.groupBy(*bucket, seat).agg(F.max(F.struct("centrality", "digest")).alias("top"))
        elected = elected.select(*bucket, F.col("top.digest").alias("a"))
        facing = left.withColumnRenamed("digest", "b").join(shuffled(elected), bucket)
        pairs = facing.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = store(verify(pairs, sets, similarity))
        links = found if links is None else links.union(found)
        if found.isEmpty():
            return links.union(link_groups(links, sets, similarity))
        both = found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        settled = facing.join(shuffled(both), ["a", "b"], "semi").unionByName(facing.where("a = b"))
        settled = settled.select(*bucket, F.col("b").alias("digest")).distinct()
        left = store(left.join(shuffled(settled), [*bucket, "digest"], "anti"))
        seats *= SEAT_GROWTH


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(digest, group)`` for every text that has a near copy; ``group`` is the same for all of them.

    Exact copies share a digest and are compared once. Texts without words have no near
    copies. A null text counts as empty; an empty table gives no rows.
    """
    keys = F.arrow_udf(band_keys, "array<long>")(F.lower(F.coalesce("text", F.lit(""))))
    signed = documents.select(text_digest(F.col("text")).alias("digest"), keys.alias("keys"))
    signed = signed.groupBy("digest").agg(F.first("keys").alias("keys"))
    members = store(signed.select("digest", F.posexplode("keys").alias("band", "key")))
    repeated = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    members = store(members.join(shuffled(repeated), ["band", "key"]))
    sets = store(shingle_table(documents, members.select("digest").distinct()))
    groups = connected_components(link_buckets(members, sets, similarity))
    return groups.select(F.col("node").alias("digest"), F.col("component").alias("group"))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each group of near copies: the smallest ``doc_id``, null last.

    Rows are told apart by a key of their own, so null and repeated ids are rows like others.
    """
    keyed = store(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")))
    groups = near_duplicate_groups(keyed.select("row.text"), similarity)
    named = keyed.select("key", "row.doc_id", text_digest(F.col("row.text")).alias("digest")).join(shuffled(groups), "digest", "left")
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    first = named.groupBy(F.coalesce("group", "digest").alias("group")).agg(F.min(rank).alias("first"))
    return keyed.join(first.select("first.key"), "key", "semi").select("row.*")


def group_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with ``group_id``, the smallest ``doc_id`` among the near copies of each.

    Copies with equal texts always share a group. A document without copies is its own
    group. Rows that repeat a ``doc_id`` and null ids keep their rows; a group in which
    every id is null has a null ``group_id``.
    """
    groups = near_duplicate_groups(documents, similarity)
    named = documents.select("doc_id", text_digest(F.col("text")).alias("digest")).join(shuffled(groups), "digest", "left")
    named = store(named.select("doc_id", "digest", F.coalesce("group", "digest").alias("group")))
    lowest = named.groupBy("group").agg(F.min("doc_id").alias("group_id"))
    return named.join(shuffled(lowest), "group").select("doc_id", "digest", "group_id")
