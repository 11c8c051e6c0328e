"""Jobs that apply each operator to stored tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm import bpe, common_lines, decontamination, near_duplicates, personal_data, quality, repeated_passages
from lotcast.llm import resampling, sharding, toxicity
from lotcast.llm.fingerprints import differing_paragraphs, fingerprint, likeness
from lotcast.llm.storage import store
from lotcast.llm.versions import splice_next
from lotcast.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
# Batches into which a table's files are dealt where an operator takes documents batch by batch.
BATCHES = 8


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per document with the id of its group of near copies."""
    return near_duplicates.group_documents(_table(spark, root, "documents")).select("doc_id", "group_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the other folds."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, documents, _table(spark, root, "labels"))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), predicted.alias("predicted"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without bytes that repeat earlier text."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents")).drop("kept")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, none above the byte limit."""
    return sharding.assign_shards(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from heuristic votes and the scorer that they train."""
    return quality.score_quality(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found within a document, with its edit distance."""
    return decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(write(F.filter("spans", lambda s: s["kind"].isin(*base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), write(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, root: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.load_vocabulary(spark, os.path.join(folder, VOCABULARY))
    return bpe.encode_and_decode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary).select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    # Ids can be null or repeat, so each row has a key, stored with it.
    versions = store(splice_next(_table(spark, root, "documents")).withColumn("row", F.monotonically_increasing_id()))
    others = F.explode(F.array(*[F.struct(F.lit(c).alias("with"), F.col(c).alias("b")) for c in ("edited", "following")]))
    pairs = versions.select("row", F.col("own").alias("a"), others.alias("other")).select("row", "a", "other.*")
    likenesses = differing_paragraphs(pairs).groupBy("row").agg(
        F.max(F.when(F.col("with") == "edited", likeness())).alias("near_edited"),
        F.max(F.when(F.col("with") == "following", likeness())).alias("near_next"),
    )
    return versions.join(likenesses, "row").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that many documents share."""
    files = sorted(_table(spark, root, "documents").inputFiles())
    batches = [spark.read.parquet(*files[i::BATCHES]) for i in range(min(BATCHES, len(files)))]
    kept = common_lines.drop_common_lines(batches)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the tenth drawn by it."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
