"""Toxicity scores learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm import linear_scorer

HELD_OUT_FOLDS = 5
THRESHOLD = 0.5


def held_out() -> F.Column:
    """Whether a document is kept out of training: one fold in ``HELD_OUT_FOLDS`` by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def score_toxicity(
    documents: DataFrame,
    training_documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = linear_scorer.MAX_TRAINING_ROWS,
) -> DataFrame:
    """``documents`` with ``held_out`` and ``toxicity`` (0 to 1, higher: likelier toxic).

    The scorer learns ``labels.toxic`` from the texts of ``training_documents``, leaving
    held-out ids aside. At most ``max_training_rows`` labelled ids, picked by a hash of
    the id, take part; every document is scored over its whole text. A null or empty text
    gets the base rate, a null id is not held out, rows with a null label are ignored,
    repeated rows score alike, and without any label all scores are 0.
    """
    sample = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .withColumn("position", F.xxhash64("doc_id"))
        .orderBy("position")
        .limit(max_training_rows)
    )
    texts = training_documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    weights = linear_scorer.train(texts)
    return documents.withColumns(
        {"held_out": F.coalesce(held_out(), F.lit(False)), "toxicity": linear_scorer.score(F.col("text"), weights)}
    )
