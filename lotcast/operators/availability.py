"""Where there is room: free lots in all car parks over time, and the nearest one when a car park is full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.operators.joins import broadcast_if_small
from lotcast.operators.reuse import materialize
from lotcast.operators.spells import SLOT
from lotcast.operators.timeline import dense_rank_desc
from lotcast.schemas import UNKNOWN

EARTH_RADIUS = 6_371_000.0
# Edges of the search cells in metres, one search for each. The last holds the whole earth.
CELL_SIZES = [1e3 * 8**i for i in range(6)]
# Places around a full car park that are asked for room before the search goes farther.
NEIGHBOURS = 16
PLACE_PATTERN = r"^([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\z"


def free_lots_over_time(final: DataFrame) -> DataFrame:
    """Free lots per snapshot and lot type, with car parks that skip a poll carried forward.

    A slot (car park and lot type) counts from the first to the last snapshot that sees it. Only
    changes are added up: what a slot gains or loses when it is seen, and all it had once it is
    seen no more. So nothing is stored for the snapshots that a slot skips. Readings without a
    car park, a lot type or a number of lots are not counted.
    """
    final = final.where(F.col("captured_at").isNotNull())
    known = final.where(F.col("CarParkID").isNotNull() & F.col("AvailableLots").isNotNull() & (F.col("LotType") != UNKNOWN))
    slot = [F.col("CarParkID").alias("car_park_id"), F.upper("LotType").alias("LotType")]
    decks = known.groupBy(*slot, "captured_at", "Location").agg(F.min("AvailableLots").alias("lots"))
    seen = decks.groupBy(*SLOT, "captured_at").agg(F.sum("lots").alias("lots"))

    polls = Window.partitionBy(*SLOT).orderBy("captured_at")
    moves = seen.select(
        *["LotType", "captured_at", "lots"],
        F.lag("lots").over(polls).alias("before"),
        F.lead("captured_at").over(polls).isNull().alias("last"),
    )
    changes = moves.groupBy("LotType", "captured_at").agg(
        F.count("*").alias("n_seen"),
        F.count_if(F.col("before").isNull()).alias("slots_in"),
        F.count_if("last").alias("slots_out"),
        F.sum(F.col("lots") - F.coalesce("before", F.lit(0))).alias("lots_in"),
        F.sum(F.when(F.col("last"), F.col("lots")).otherwise(0)).alias("lots_out"),
    )

    # From here on there is one row per snapshot and lot type. Rank 1 is the newest snapshot.
    snapshots = materialize(dense_rank_desc(final.select("snapshot_id", "captured_at").distinct(), "captured_at", "rank"))
    ranked = changes.join(snapshots.select("captured_at", "rank"), "captured_at")
    order = Window.partitionBy("LotType").orderBy(F.desc("rank"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    after = {f"{c}_after": F.sum(f"{c}_in").over(upto) - F.sum(f"{c}_out").over(upto) for c in ("slots", "lots")}
    ranked = ranked.withColumns({**after, "next": F.lead("rank").over(order)})
    covered = F.sequence("rank", F.coalesce(F.col("next") + 1, "rank"), F.lit(-1).cast("long"))
    filled = ranked.select("*", covered.alias("covered")).withColumnRenamed("rank", "own").withColumn("rank", F.explode("covered"))
    here = F.col("rank") == F.col("own")
    n_slots = F.col("slots_after") + F.when(here, F.col("slots_out")).otherwise(0)
    filled = filled.select(
        *["LotType", "rank", n_slots.alias("n_slots")],
        (n_slots - F.when(here, F.col("n_seen")).otherwise(0)).alias("n_carried"),
        (F.col("lots_after") + F.when(here, F.col("lots_out")).otherwise(0)).alias("free_lots"),
    )
    return filled.where("n_slots > 0").join(snapshots, "rank").select(
        "snapshot_id", "LotType", "captured_at", "n_slots", "n_carried", "free_lots"
    )


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle metres between two places in radians."""
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def with_place(readings: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` in radians and ``x``, ``y``, ``z`` in metres, null unless ``Location`` is two degrees."""
    lat, lon = (F.regexp_extract("Location", PLACE_PATTERN, i).try_cast("double") for i in (1, 2))
    placed = readings.withColumns({"lat": F.radians(lat), "lon": F.radians(F.when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), lon))})
    return placed.withColumns(
        {
            "x": EARTH_RADIUS * F.cos("lat") * F.cos("lon"),
            "y": EARTH_RADIUS * F.cos("lat") * F.sin("lon"),
            "z": EARTH_RADIUS * F.sin("lat"),
        }
    )


def with_cells(placed: DataFrame, size: float, reach: int) -> DataFrame:
    """One row for each cell of a grid in space within ``reach`` cells of a place, in ``cell_x``, ``cell_y`` and ``cell_z``.

    A grid in space has neither poles nor a date line, and no two places are farther apart in
    it than on the ground.
    """
    for axis in "xyz":
        cell = F.floor(F.col(axis) / size)
        placed = placed.withColumn(f"cell_{axis}", F.explode(F.sequence(cell - reach, cell + reach)) if reach else cell)
    return placed.drop("x", "y", "z")


def _search(asked: DataFrame, offered: DataFrame, keys: list[str], size: float) -> DataFrame:
    """Pairs of a place asked about and one offered in the cells around it, with ``distance_m``."""
    near = with_cells(asked, size, 1).join(with_cells(offered, size, 0), [*keys, "cell_x", "cell_y", "cell_z"])
    return near.withColumn("distance_m", distance(*[F.col(c) for c in ("lat", "lon", "to_lat", "to_lon")]))


def nearest_places(asked: DataFrame, offered: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """For each place asked about, the ``n`` nearest places offered for its lot type and any as near as the last.

    ``reach`` is the distance up to which a place's list is complete.
    """
    place = ["LotType", "lat", "lon"]
    own, found = Window.partitionBy(*place), None
    for size in CELL_SIZES:
        near = _search(asked, offered, ["LotType"], size).where(F.col("distance_m") < size * (1 - 1e-9))
        near = near.withColumn("nth", F.rank().over(own.orderBy("distance_m"))).where(F.col("nth") <= n)
        near = near.withColumns({"n_near": F.count("*").over(own), "reach": F.max("distance_m").over(own)})
        if size == CELL_SIZES[-1]:
            near = near.withColumn("reach", F.when(F.col("n_near") < n, F.lit(float("inf"))).otherwise(F.col("reach")))
        else:
            near = near.where(F.col("n_near") >= n)
        settled = materialize(near.select(*place, "to_lat", "to_lon", "distance_m", "reach"))
        found = settled if found is None else found.unionByName(settled)
        asked = materialize(asked.join(settled.select(*place).distinct(), place, "anti"))
        if asked.isEmpty():
            break
    return found


def nearest_free_car_park(final: DataFrame) -> DataFrame:
    """For every snapshot and slot full in it, the nearest other car park with room for that lot type.

    Car parks stay where they are, so the nearest places of each are found once for all snapshots, and
    a full slot only asks which of these have room. Where none has, the slot looks through the cells
    around it, first small ones. What is found within one cell's width is the nearest. Readings without
    a usable place take no part, and a slot without any alternative keeps its row with nulls.
    """
    slot = ["snapshot_id", *SLOT]
    named = final.where(F.col("CarParkID").isNotNull()).select(
        "snapshot_id", F.col("CarParkID").alias("car_park_id"), F.upper("LotType").alias("LotType"), "Location", "AvailableLots"
    )
    # Every key up to the full slots begins with the snapshot, so this is the only shuffle before them.
    decks = named.repartition("snapshot_id").groupBy(*slot, "Location").agg(F.max("AvailableLots").alias("lots"))
    decks = decks.withColumn("most", F.max("lots").over(Window.partitionBy(*slot)))
    decks = materialize(with_place(decks).drop("Location"))
    full = decks.where("most <= 0")
    free = decks.where("lots > 0 AND lon IS NOT NULL").select(
        "snapshot_id", "LotType", F.col("car_park_id").alias("alternative_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *"xyz"
    )

    left = full.where("lon IS NOT NULL").select(*slot, "lat", "lon", *"xyz")
    places = [df.drop("snapshot_id", "car_park_id", "alternative_id").distinct() for df in (left, free)]
    around = nearest_places(*map(materialize, places))
    asked = left.drop(*"xyz").join(broadcast_if_small(around), ["LotType", "lat", "lon"])
    seen = asked.join(free.drop(*"xyz"), ["snapshot_id", "LotType", "to_lat", "to_lon"], "left")
    with_room = F.when(F.col("alternative_id").isNotNull(), F.struct("distance_m", "alternative_id"))
    best = seen.groupBy(*slot).agg(F.min(with_room).alias("best"), F.min("reach").alias("reach"))
    found = materialize(best.where(F.col("best.distance_m") <= F.col("reach")).drop("reach"))

    # Slots without room anywhere else are not looked for, so every search ends with a find.
    group = ["snapshot_id", "LotType"]
    left = materialize(left.join(found, slot, "anti"))
    free = materialize(free.join(broadcast_if_small(left.select(*group).distinct()), group, "semi"))
    left = left.join(free.select(*group).distinct(), group, "semi")
    for size in CELL_SIZES:
        if left.isEmpty():
            break
        best = _search(left, free, group, size).groupBy(*slot).agg(F.min(F.struct("distance_m", "alternative_id")).alias("best"))
        settled = materialize(best.where(F.col("best.distance_m") < size * (1 - 1e-9)))
        found = found.unionByName(settled)
        left = materialize(left.join(settled, slot, "anti"))
    return full.select(*slot).distinct().join(found, slot, "left").select(*slot, "best.alternative_id", "best.distance_m")
