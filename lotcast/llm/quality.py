"""Quality scores from overlapping heuristics, without labelled documents.

Each heuristic votes that a text is good or bad, or abstains. Expectation-maximisation
estimates from all votes how often each heuristic is right, which gives every pattern of
votes a probability of being good. Those probabilities train a linear scorer over hashed
text features, which also judges texts on which the heuristics abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm import linear_scorer
from lotcast.llm.storage import store
from lotcast.llm.text_blocks import hash_words, text_blocks

BAD, GOOD, ABSTAIN = 0, 1, 2
PASSES = 50
# A labeller calls at most about this share of good texts bad. Without the bound, defects that
# only one labeller sees would count as its mistakes.
FALSE_ALARMS = 0.005
THRESHOLD = 0.5


@dataclass(frozen=True)
class Labeller:
    """Votes good up to ``good``, bad from ``bad`` on (or the reverse), and abstains between."""

    measure: str
    good: float
    bad: float


LABELLERS = [
    Labeller("symbols", 0.003, 0.02),  # share of characters that prose hardly uses
    Labeller("capitals", 0.15, 0.4),  # share of capitals among ASCII letters
    Labeller("exclamations", 0.003, 0.02),  # share of exclamation marks
    Labeller("echoes", 0.03, 0.1),  # share of words that repeat the word before
    Labeller("words", 20, 4),  # number of words
]
MEASURES = [labeller.measure for labeller in LABELLERS]


def _counter(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOLS = _counter("#$%&*|<>{}[]\\^~=_@")
CAPITALS = _counter("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | _counter("abcdefghijklmnopqrstuvwxyz")
EXCLAMATION = _counter("!")


def measure_texts(texts: pa.Array) -> pa.Array:
    """The measures of every text, in the order of ``LABELLERS``."""
    found = []
    for block in text_blocks(texts):

        def count(kind: np.ndarray, data: np.ndarray = block.data, offsets: np.ndarray = block.offsets) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(kind[data]))[offsets])

        size = np.maximum(np.diff(block.offsets), 1)
        words = hash_words(block)
        rows, totals = words.rows, np.diff(words.bounds)
        echo = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
        echoes = np.bincount(rows[1:][echo], minlength=block.rows) / np.maximum(totals, 1)
        capitals = count(CAPITALS) / np.maximum(count(LETTERS), 1)
        found.append(np.stack([count(SYMBOLS) / size, capitals, count(EXCLAMATION) / size, echoes, totals], axis=1))
    values = np.concatenate(found) if found else np.zeros((0, len(LABELLERS)))
    return pa.StructArray.from_arrays([pa.array(v) for v in values.T], names=MEASURES)


def vote(labeller: Labeller) -> F.Column:
    value, rising = F.col(f"measures.{labeller.measure}"), labeller.good > labeller.bad
    good = value >= labeller.good if rising else value <= labeller.good
    bad = value <= labeller.bad if rising else value >= labeller.bad
    return F.when(good, GOOD).when(bad, BAD).otherwise(ABSTAIN)


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that each pattern of votes belongs to a good text.

    Each labeller sees a defect of its own, so one bad vote makes a text suspect at first.
    Then each labeller's vote rates in good and bad texts and the probabilities that
    follow from them are estimated in turn.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.01, 0.99)
    for _ in range(PASSES):
        likelihood = []
        for most_wrong, share in ((1.0, 1 - good), (FALSE_ALARMS, good)):
            weight = share * counts
            total = np.full(len(counts), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for votes in patterns.T:
                rates = np.bincount(votes, weight, 3) + 0.5
                rates /= rates.sum()
                rates[BAD] = min(rates[BAD], most_wrong)
                total += np.log(rates)[votes]
            likelihood.append(total)
        good = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -35, 35)))
    return good


def score_quality(documents: DataFrame, max_training_rows: int = linear_scorer.MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, votes, posterior, quality, keep)`` of every document.

    ``votes`` holds 1 (good), 0 (bad) or 2 (abstains) for each labeller, ``posterior`` what
    they imply together and ``quality`` the trained score, both from 0 to 1; ``keep`` says
    that the score reaches ``THRESHOLD``. Vote patterns are counted over all documents; the
    scorer learns from at most ``max_training_rows`` of them, picked by a hash of the id.
    Null texts count as empty and repeated rows score alike. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select("doc_id", F.arrow_udf(measure_texts, ", ".join(f"{m} double" for m in MEASURES))(text).alias("measures"))
    voted = store(measured.select("doc_id", F.array(*[vote(labeller) for labeller in LABELLERS]).alias("votes")))
    # At most three votes to the power of the number of labellers.
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return voted.select("doc_id", "votes", *[F.lit(0.0).alias(c) for c in ("posterior", "quality")], F.lit(False).alias("keep"))
    posteriors = estimate_posteriors(np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns], float))
    spark = documents.sparkSession
    table = F.broadcast(spark.createDataFrame([(p["votes"], float(x)) for p, x in zip(patterns, posteriors, strict=True)], "votes array<int>, posterior double"))
    judged = voted.join(table, "votes")
    sample = judged.withColumn("position", F.xxhash64("doc_id")).orderBy("position").limit(max_training_rows)
    sample = sample.select("doc_id", "position", F.col("posterior").alias("label")).dropDuplicates(["doc_id"])
    weights = linear_scorer.train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = documents.select("doc_id", linear_scorer.score(F.col("text"), weights).alias("quality"), F.arrow_udf(measure_texts, ", ".join(f"{m} double" for m in MEASURES))(text).alias("measures"))
    scored = scored.select("doc_id", "quality", F.array(*[vote(labeller) for labeller in LABELLERS]).alias("votes")).join(table, "votes")
    return scored.select("doc_id", "votes", "posterior", "quality", (F.col("quality") >= THRESHOLD).alias("keep"))
