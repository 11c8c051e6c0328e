"""Cleans a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents that the next
one works on; ``run`` writes every result to the cluster's shared folder in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from lotcast.llm.queries import VOCABULARY
from lotcast.llm.storage import store
from lotcast.sources.tables import table_path


def _aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``others``, where no operator's own columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity scorer does not reject. It learns from the stored labels.

    Each row is judged by its text alone, so null and repeated ids make no difference. A null or
    empty text gets the base rate of toxic texts and stays while that is below the threshold.
    """
    known = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels"))
    scored = toxicity.score_toxicity(_aside(docs), known, labels)
    return _back(scored.where(F.col("toxicity") < toxicity.THRESHOLD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of the stored benchmark.

    Texts are known by a digest of their own, not by ``doc_id``: of rows that share an id, or have
    none, only those with such a passage go. Null texts stay.
    """
    benchmark = spark.read.parquet(table_path(tables, "benchmark"))
    digest = F.sha2("text", 256)
    found = decontamination.find_contamination(docs.select(digest.alias("doc_id"), "text"), benchmark)
    found = found.select(F.col("doc_id").alias("digest")).distinct()
    return _back(_aside(docs).join(found, digest == F.col("digest"), "left_anti"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; ``n_chars`` follows. Null texts stay null."""
    found = personal_data.find_personal_data(_aside(docs))
    clean = _back(found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans"))), docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their token ids, packed as little-endian 32-bit integers, and their number.

    A null or empty text has no tokens.
    """
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.withColumn("token_ids", bpe.encode(F.col("text"), vocabulary))
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables))
    return docs
