"""Linear text scorer over hashed word features, fitted with FTRL-proximal.

A text's features are the words it holds, pairs of neighbouring words, pairs with one
word skipped between them, word beginnings, what stands between words, and whether a word
follows itself, each hashed to one of ``2 ** HASH_BITS`` places and counted once. FTRL-proximal keeps a learning rate per place and sets most
weights to exactly zero, so the fitted weights are a short list whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.text_blocks import Block, hash_words, mix, prefix_hashes, text_blocks

HASH_BITS = 20
BEGINNING_BYTES = 5
BIAS = 0

# FTRL-proximal settings. The L1 term is high because most hashed pairs occur once.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0
EPOCHS = 3
# Bound on the rows one fit reads: the fit runs in one task, holding their features.
MAX_TRAINING_ROWS = 12_000


def hashed_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature places of a block, repeats included, and the row of each."""
    words = hash_words(block)
    hashes, rows = words.hashes, words.rows
    found = [(mix(hashes + np.uint64(1)), rows)]
    for gap in (1, 2):
        together = rows[gap:] == rows[:-gap]
        pairs = mix(hashes[:-gap] * np.uint64(2 * gap + 3) + hashes[gap:])
        found.append((pairs[together], rows[gap:][together]))
        if gap == 1:
            twice = together & (hashes[1:] == hashes[:-1])
            found.append((np.full(twice.sum(), mix(np.zeros(1, np.uint64))[0]), rows[1:][twice]))
    sums, factors = prefix_hashes(block.data)
    together = rows[1:] == rows[:-1]
    last, following = words.ends[:-1][together], words.starts[1:][together]
    found.append((mix((sums[following] - sums[last]) * factors[last] + np.uint64(2)), rows[1:][together]))
    ends = np.minimum(words.starts + BEGINNING_BYTES, words.ends)
    found.append((mix((sums[ends] - sums[words.starts]) * factors[words.starts]), rows))
    places = np.concatenate([h for h, _ in found]) >> np.uint64(64 - HASH_BITS)
    return places.astype(np.int64), np.concatenate([r for _, r in found])


def _distinct(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((rows << HASH_BITS) | places)
    return keys & ((1 << HASH_BITS) - 1), keys >> HASH_BITS


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights after ``EPOCHS`` passes in the order given. Labels may be probabilities."""
    z = np.zeros(1 << HASH_BITS)
    n = np.zeros(1 << HASH_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        kept = np.abs(pull) > L1
        return np.where(kept, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for at, label in zip(features, labels, strict=True):
            current = weights(at)
            gradient = _sigmoid(current.sum()) - label
            change = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - change * current
            n[at] += gradient**2
    return weights(slice(None))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _row_features(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        places, rows = _distinct(*hashed_features(block))
        bounds = np.searchsorted(rows, np.arange(block.rows + 1))
        for r in range(block.rows):
            yield np.append(places[bounds[r] : bounds[r + 1]], BIAS).astype(np.int32)


def train(rows: DataFrame) -> dict[str, np.ndarray]:
    """Fit weights on ``rows`` (``text``, ``label`` from 0 to 1, ``position``: the order of the fit).

    The caller bounds ``rows`` by ``MAX_TRAINING_ROWS``. Features are computed where the
    texts are; one task then fits, and only non-zero weights (``place``, ``weight``)
    reach the driver, at most ``2 ** HASH_BITS``. No rows give no weights.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in _row_features(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("position"), batch.column("label"), pa.array(found, pa.binary())],
                names=["position", "label", "features"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            features += [np.frombuffer(f.as_py(), np.int32) for f in batch.column("features")]
            labels += batch.column("label").to_pylist()
        fitted = fit_ftrl(features, np.array(labels)) if labels else np.zeros(0)
        kept = np.flatnonzero(fitted)
        yield pa.record_batch([pa.array(kept, pa.int64()), pa.array(fitted[kept])], names=["place", "weight"])

    lowered = rows.select("position", F.col("label").cast("double").alias("label"), F.lower("text").alias("text"))
    featured = lowered.mapInArrow(featurize, "position long, label double, features binary")
    fitted = featured.repartition(1).sortWithinPartitions("position").mapInArrow(fit, "place long, weight double")
    weights = fitted.toArrow()
    return {name: weights.column(name).to_numpy() for name in ("place", "weight")}


def score(text: Column, weights: dict[str, np.ndarray]) -> Column:
    """Score from 0 to 1 of every whole text. Null and empty texts get the base rate.

    Without weights (nothing to learn from) every score is 0.
    """
    if not len(weights["place"]):
        return F.lit(0.0)

    def score_texts(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << HASH_BITS)
        table[weights["place"]] = weights["weight"]
        totals = []
        for block in text_blocks(texts):
            places, rows = hashed_features(block)
            known = table[places] != 0
            places, rows = _distinct(places[known], rows[known])
            known = places != BIAS
            totals.append(np.bincount(rows[known], table[places[known]], block.rows) + table[BIAS])
        return pa.array(_sigmoid(np.concatenate(totals)) if totals else [], pa.float64())

    return F.arrow_udf(score_texts, "double")(F.lower(F.coalesce(text, F.lit(""))))
