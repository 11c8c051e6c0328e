"""Hard negatives: rows of another label that score a little below an anchor's own kind.

A score is the inner product of two vectors in whole numbers. Anchors are linked into a
spanning tree in which neighbours lie close together. If ``d`` is the distance between two
linked anchors, their scores for a row of length ``r`` differ by at most ``d * r``. So what is
known at one anchor bounds the scores at the next one, and only rows whose bounds reach into
the wanted window are scored there.

Rows and anchors meet in cells: a bounded number of rows and one block of anchors each. Every
cell keeps its best few rows for each anchor, and a last step ranks those of all cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.storage import store

# Vector components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Least and largest score of a negative, in percent of the positive's.
LEAST_PERCENT, LARGEST_PERCENT = 30, 90
CELL_ROWS, CELL_ANCHORS = 1024, 4096
CELL = ["size", "row_group", "anchor_group"]
# Widens the bounds a little, so that rounding never rules out a row.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector, size)`` of the rows that can take part.

    Rows without id, label or vector, and those with a missing or infinite component, are left
    out. Of rows that share an id, the one with the smallest label, then vector, stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.*", F.size("row.vector").alias("size"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points in the order in which a smallest spanning tree takes them in, and each one's parent."""
    points = points.astype(np.float64)
    nearest, link = np.full(len(points), np.inf), np.full(len(points), -1)
    left = np.ones(len(points), bool)
    order = []
    while len(order) < len(points):
        at = int(np.argmin(np.where(left, nearest, np.inf))) if order else 0
        order.append(at)
        left[at] = False
        distance = np.linalg.norm(points - points[at], axis=1)
        closer = left & (distance < nearest)
        nearest[closer], link[closer] = distance[closer], at
    return np.array(order), link


def _link_anchors(block: pa.Table) -> pa.Table:
    """Adds each anchor's place in the tree of its block, and its parent's."""
    order, link = _spanning_tree(_matrix(block["vector"]))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    parent = np.where(link < 0, -1, place[link])
    return block.append_column("place", pa.array(place)).append_column("parent", pa.array(parent))


def link_anchors(anchors: DataFrame, groups: int) -> DataFrame:
    """Anchors in groups of bounded size, each linked into a spanning tree."""
    grouped = anchors.withColumn("anchor_group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in grouped.schema)}, place long, parent long"
    return grouped.groupBy("size", "anchor_group").applyInArrow(_link_anchors, schema)


def _scores(rows: np.ndarray, anchors: np.ndarray, parents: np.ndarray,
            wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that ``wanted(anchor, low, high)`` picks by their bounds, with their scores."""
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1) * (1 + SLACK)
    low = np.empty((len(anchors), len(rows)))
    high = np.empty_like(low)
    for i, parent in enumerate(parents):
        if parent < 0:
            low[i] = high[i] = rows @ anchors[i]
        else:
            reach = np.linalg.norm((anchors[i] - anchors[parent]).astype(np.float64)) * lengths
            low[i], high[i] = low[parent] - reach, high[parent] + reach
        picked = wanted(i, low[i], high[i])
        scores = rows[picked] @ anchors[i]
        low[i, picked] = high[i, picked] = scores
        yield i, picked, scores


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _cell_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    anchors = anchors.sort_by("place")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

    def same_label(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = np.flatnonzero((labels == anchor_labels[i]) & (ids != anchor_ids[i]))
        if len(own) > POSITIVES:
            own = own[high[own] >= np.partition(low[own], -POSITIVES)[-POSITIVES]]
        return own

    found = []
    if len(rows) and len(anchors):
        for i, picked, scores in _scores(_matrix(rows["vector"]), _matrix(anchors["vector"]), anchors["parent"].to_numpy(), same_label):
            best = _best(ids[picked], scores, POSITIVES)
            found.append((np.full(len(best), anchor_ids[i]), ids[picked][best], scores[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _cell_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    anchors = anchors.sort_by("place")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives = [[(p["positive_id"], p["positive_score"]) for p in found or []] for found in anchors["positives"].to_pylist()]

    def in_window(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        reached = [(100 * high >= LEAST_PERCENT * score) & (100 * low <= LARGEST_PERCENT * score) for _, score in positives[i]]
        return np.flatnonzero((labels != anchor_labels[i]) & reduce(np.logical_or, reached, np.zeros(len(ids), bool)))

    found = []
    if len(rows) and len(anchors):
        for i, picked, scores in _scores(_matrix(rows["vector"]), _matrix(anchors["vector"]), anchors["parent"].to_numpy(), in_window):
            for positive, score in positives[i]:
                fits = np.flatnonzero((LEAST_PERCENT * score <= 100 * scores) & (100 * scores <= LARGEST_PERCENT * score))
                best = fits[_best(ids[picked][fits], scores[fits], NEGATIVES)]
                same = [np.full(len(best), value) for value in (anchor_ids[i], positive, score)]
                found.append((*same, ids[picked][best], scores[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.array([], np.int64)] * len(names)
    return pa.table({name: column.astype(np.int64) for name, column in zip(names, columns)})


def _compare(rows: DataFrame, anchors: DataFrame, row_groups: int, anchor_groups: int, cell: Callable, schema: str) -> DataFrame:
    """What ``cell`` finds between every group of rows and every group of anchors."""
    rows = rows.withColumn("row_group", F.pmod(F.xxhash64("vec_id"), F.lit(row_groups)))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_groups - 1).cast("long"))).alias("anchor_group"))
    anchors = anchors.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_groups - 1).cast("long"))).alias("row_group"))
    return rows.groupBy(*CELL).cogroup(anchors.groupBy(*CELL)).applyInArrow(cell, schema)


def _ranked(found: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to ten hard negatives for each of the five best positives of every anchor.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors by
    id or label. Positives are the other rows of the anchor's label with the highest scores.
    Their negatives are the rows of other labels with the highest scores among those from 30 to
    90 percent of the positive's. Ties go to the smaller id. Only vectors of equal length are
    compared. An anchor without positives, or a positive without such rows, gives nothing.
    """
    rows = store(whole_vectors(vectors))
    row_groups = -(-rows.count() // CELL_ROWS) or 1
    anchors = rows.where(is_anchor)
    anchor_groups = -(-anchors.count() // CELL_ANCHORS) or 1
    anchors = store(link_anchors(anchors, anchor_groups))

    schema = "anchor_id long, positive_id long, positive_score long"
    found = _compare(rows, anchors, row_groups, anchor_groups, _cell_positives, schema)
    positives = _ranked(found, ["anchor_id"], "positive", POSITIVES).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    anchors = store(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))

    schema += ", negative_id long, negative_score long"
    found = _compare(rows, anchors, row_groups, anchor_groups, _cell_negatives, schema)
    return _ranked(found, ["anchor_id", "positive_id"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
