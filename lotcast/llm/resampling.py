"""Draws the documents that look most like a target collection.

Runs of words are hashed into buckets and counted over the corpus and over the target. A
bucket's gain says how much likelier the target is to use it. A document's weight is the mean
gain of its runs, and a random number made from its id is added, so that drawing the highest
scores is drawing without replacement with those weights.

Texts are worked on in blocks, joined by separators. One pattern finds all words of a block,
and the places where texts begin tell which runs would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.storage import store

# Words are runs of digits, letters and all characters beyond ASCII, seen as UTF-8.
WORDS = re.compile(rb"([0-9a-z\x80-\xff]+)")
AFTER_WORD = re.compile(rb"[^0-9a-z\x80-\xff]|\Z")
SEPARATOR = b"\0"
BLOCK_BYTES = 1 << 20
BUCKETS, LONGEST_RUN, MIN_WORDS, SHARE, SEED = 10_000, 1, 20, 10, 2024
# Scores whose counts are added up together; see ``_higher_scores``.
BAND = 256


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of the joined texts with the number of each one's text, one bounded block after another."""
    joined = SEPARATOR.join(texts).lower()
    begins = np.cumsum([0] + [len(text) + len(SEPARATOR) for text in texts[:-1]])
    at = 0
    while at < len(joined):
        end = AFTER_WORD.search(joined, min(at + BLOCK_BYTES, len(joined))).start()
        parts = WORDS.split(joined[at:end])
        places = at + np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[:-1:2]
        yield parts[1::2], np.searchsorted(begins, places, "right") - 1
        at = end


def hashed_runs(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every run of 1 to ``longest`` words within one text, by blocks."""
    words, owners = [], np.array([], np.int64)
    for more, of in _blocks(texts):
        old = len(words)
        words, owners = words + more, np.concatenate([owners, of])
        for n in range(1, longest + 1):
            # Runs that end before the new words have been counted with an earlier block.
            first, last = max(old - n + 1, 0), len(words) - n + 1
            if first >= last:
                continue
            runs = words[first:last] if n == 1 else [b" ".join(words[i : i + n]) for i in range(first, last)]
            hashes = np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets
            whole = owners[first:last] == owners[first + n - 1 :]
            yield owners[first:last][whole], hashes[whole]
        keep = len(words) - longest + 1
        words, owners = words[max(keep, 0) :], owners[max(keep, 0) :]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, hashes in hashed_runs(_texts(batch), longest, buckets):
                total += np.bincount(hashes, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(buckets, np.int64)
    for row in counted.collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier the target uses each bucket, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus, target)], np.int64
    )


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document; without words the weight is 0."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            features, total = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            texts = _texts(batch)
            for owners, hashes in hashed_runs(texts, longest, len(gains)):
                features += np.bincount(owners, minlength=rows)
                # Exact, as sums of whole numbers this small are in floating point.
                total += np.bincount(owners, gains[hashes], minlength=rows).astype(np.int64)
            words = features
            if longest > 1:
                words = sum((np.bincount(owners, minlength=rows) for _, owners in _blocks(texts)), np.zeros(rows, np.int64))
            columns = {"doc_id": batch["doc_id"], "n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(add_up, f"doc_id {kind}, n_words long, n_features long, weight long")


def _higher_scores(scores: DataFrame) -> DataFrame:
    """For each score, how many rows have a higher one.

    Scores are added up within bands, and only the bands' totals are ever ordered as a whole.
    Their number depends on the range of scores, not on the number of rows.
    """
    counts = scores.groupBy("score").agg(F.count("*").alias("n")).withColumn("band", F.floor(F.col("score") / BAND))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("band").agg(F.sum("n").alias("n"))
    bands = bands.select("band", F.coalesce(F.sum("n").over(before(Window.orderBy(F.desc("band")))), F.lit(0)).alias("above"))
    within = F.coalesce(F.sum("n").over(before(Window.partitionBy("band").orderBy(F.desc("score")))), F.lit(0))
    return counts.select("score", "band", within.alias("within")).join(bands, "band").select(
        "score", (F.col("above") + F.col("within")).alias("higher")
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: int = SHARE,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's weight and score, and the rank of those drawn.

    Drawn are ``share`` percent of the documents with at least ``min_words`` words, by the
    highest scores; ties go to the smaller id. Others have no rank. Null texts count as empty.
    Documents without an id share one random number; rows that repeat an id and a text tie and
    have ranks next to each other. An empty target draws by corpus rarity alone. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    fits = F.col("n_words") >= min_words
    scored = store(weigh(documents, gains, longest).select("*", (F.col("weight") + noise).alias("score"), fits.alias("fits")))

    drawn = scored.where("fits").count() * share // 100
    higher = _higher_scores(scored.where("fits")).where(F.col("higher") < drawn)
    in_score = Window.partitionBy("score", "fits").orderBy("doc_id", "n_features", "weight")
    rank = F.when(F.col("fits"), F.col("higher") + F.row_number().over(in_score))
    ranked = scored.join(higher, "score", "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
