"""One regression forest that can be saved and loaded as a pipeline stage.

Spark counts the training rows that are alike to the forest, and each task grows some of the
trees from these counts. So a task's memory follows the number of profiles, not the length of the
history, and a row takes seven small numbers however many levels the profile columns have.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.operators.forest_params import LABEL, MEAN, ForestParams
from lotcast.operators.grouped_forests import grow_tree, pass_down
from lotcast.schemas import PROFILE

# Tasks that share the trees out among them; each gets a copy of the counts.
TASKS = 20
# Borders of the mean are looked for among this many steps for each lot.
STEPS = 16


def _places(vocabulary: list[str], borders: list[float]) -> tuple[Callable[..., pa.Array], np.ndarray]:
    """The function that codes rows, and the input to which each place belongs.

    Every token ``column=level`` has a place. What has none in its column shares one more: nulls,
    the baseline and levels never seen. The places of the mean come last.
    """
    levels = [[t[len(c) + 1 :] for t in vocabulary if t.startswith(f"{c}=")] for c in PROFILE]
    sizes = [len(own) + 1 for own in levels] + [len(borders) + 1]
    starts = np.cumsum([0, *sizes])

    def code(mean: pa.Array, *profile: pa.Array) -> pa.Array:
        found = [pc.index_in(c, pa.array(own, pa.string())).fill_null(-1) for c, own in zip(profile, levels, strict=True)]
        found = [f.to_numpy(zero_copy_only=False) + 1 for f in found]
        found.append(np.searchsorted(borders, mean.to_numpy(zero_copy_only=False)))
        places = np.column_stack(found) + starts[:-1]
        return pa.FixedSizeListArray.from_arrays(pa.array(places.ravel(), pa.int32()), len(sizes)).cast(pa.list_(pa.int32()))

    return code, np.repeat(np.arange(len(sizes)), sizes)


def _coded(code: Callable[..., pa.Array]) -> Column:
    def coded(mean: pa.Array, *profile: pa.Array) -> pa.Array:
        return code(mean, *profile)

    return F.arrow_udf(coded, "array<int>")(F.col(MEAN).cast("double"), *[F.col(c).cast("string") for c in PROFILE])


def _matrix(codes: pa.Array) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(len(codes), -1).astype(np.int64)


class SavedForest(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``raw_prediction``, the mean of what all trees say."""

    vocabulary = Param(Params._dummy(), "vocabulary", "tokens column=level with a place of their own")
    borders = Param(Params._dummy(), "borders", "borders between the places of the daily mean")
    splits = Param(Params._dummy(), "splits", "for each tree, the place by which each node is split, or -1")
    means = Param(Params._dummy(), "means", "for each tree, the mean label of each node")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        code, column_of = _places(self.getOrDefault("vocabulary"), self.getOrDefault("borders"))
        trees = [tuple(map(np.array, tree)) for tree in zip(self.getOrDefault("splits"), self.getOrDefault("means"), strict=True)]

        def predict(codes: pa.Array) -> pa.Array:
            rows = _matrix(codes)
            return pa.array(sum(pass_down(rows, *tree, column_of) for tree in trees) / len(trees), pa.float64())

        return dataset.withColumn("raw_prediction", F.arrow_udf(predict, "double")(_coded(code)))


def fit(training: DataFrame, vocabulary: list[str], params: ForestParams) -> SavedForest:
    """Grow the forest from ``training``, which has at least one row and no null label or mean.

    The same rows give the same forest, in whatever order they come.
    """
    steps = F.ceil(F.col(MEAN) * STEPS) / STEPS
    parts = [i / params.max_bins for i in range(1, params.max_bins)]
    borders = sorted(set(training.agg(F.percentile(steps, parts)).first()[0]))
    code, column_of = _places(vocabulary, borders)
    alike = training.select(_coded(code).alias("codes"), F.col(LABEL).cast("double").alias("label"))
    alike = alike.groupBy("codes", "label").agg(F.count("*").alias("n"))

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        cells, labels, sizes = _matrix(table["codes"].combine_chunks()), table["label"].to_numpy(), table["n"].to_numpy()
        order = np.lexsort([labels, *cells.T])
        cells, labels, sizes = cells[order], labels[order], sizes[order]
        numbers = range(key[0].as_py(), params.num_trees, TASKS)
        trees = []
        for number in numbers:
            weight = np.random.default_rng([params.seed, number]).poisson(sizes)
            trees.append(grow_tree(cells, weight if weight.any() else sizes, labels, column_of, params.max_depth))
        return pa.table({"tree": pa.array(numbers, pa.int32()), "splits": [s for s, _ in trees], "means": [m for _, m in trees]})

    tasks = min(TASKS, params.num_trees)
    copies = alike.select("*", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    # A fixed number of partitions, as these few rows mean much work.
    grown = copies.repartition(2 * tasks, "task").groupBy("task").applyInArrow(grow, "tree int, splits array<long>, means array<double>")
    trees = sorted(grown.collect(), key=lambda row: row["tree"])
    forest = SavedForest()
    return forest._set(vocabulary=vocabulary, borders=borders, splits=[t["splits"] for t in trees], means=[t["means"] for t in trees])
