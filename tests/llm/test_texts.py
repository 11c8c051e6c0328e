"""Near duplicates, repeated passages and decontamination against direct versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotcast.llm import decontamination, near_duplicates, repeated_passages
from lotcast.llm.components import connected_components
from lotcast.llm.storage import store
from lotcast.llm.text_blocks import hash_words, text_blocks

SCHEMA = "doc_id long, text string, key string, digest string, spans string"


def documents(spark, texts):
    """Rows whose extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", "d", "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(rng, words):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(words))


def test_words_hash_alike_wherever_they_stand():
    column = pa.array(["One two", None, "", "two,one! été", "two one"]).slice(1)
    (block,) = text_blocks(column)
    words = hash_words(block)
    assert np.diff(words.bounds).tolist() == [0, 0, 3, 2]
    assert words.hashes[0] == words.hashes[3] and words.hashes[1] == words.hashes[4]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        hashes = rng.integers(0, 2**44, 40).astype(np.uint64)
        a, b = rng.integers(1, 9, 40), rng.integers(1, 9, 40)
        times = near_duplicates.bag_signatures(np.tile(hashes, 2), np.repeat([0, 1], 40), np.append(a, b), 2)
        errors.append((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def similarity(a, b):
    bags = []
    for text in (a, b):
        words = re.findall(r"\w+", (text or "").lower())
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))))
    return sum((bags[0] & bags[1]).values()) / max(sum((bags[0] | bags[1]).values()), 1)


def test_groups_hold_all_similar_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "one", "x " * 3000]
    for _ in range(12):
        base = prose(rng, 200).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(200)] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_documents(documents(spark, texts)).collect()}
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8 or (texts[i] or "") == (texts[j] or ""):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))


def test_a_full_bucket_loses_no_link(spark):
    # The highest digests are elected first: here unrelated texts, and one that only 1 resembles.
    sets = {0: range(20, 120), 1: range(10, 110), 2: range(500, 600), 3: range(505, 605), 99: range(100)}
    for chain in (True, False):
        chosen = {i: list(s) for i, s in sets.items() if chain or i in (2, 3)}
        chosen |= {i: list(range(i * 1000, i * 1000 + 100)) for i in range(10, 90)}
        table = spark.createDataFrame([(bytes([i]), s) for i, s in chosen.items()], "digest binary, shingles array<int>")
        bucket = table.select(F.lit(0).alias("band"), F.lit(0).alias("key"), "digest")
        links = connected_components(near_duplicates.link_buckets(bucket, table, 0.8)).collect()
        want = {2: 2, 3: 2} | ({0: 0, 1: 0, 99: 0} if chain else {})
        assert {r["node"][0]: r["component"][0] for r in links} == want


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(10)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(None, a), (None, b), (None, b + " end"), (5, c), (5, c), (5, d), (3, c + " end")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = [tuple(r) for r in kept.collect()]
    assert len(got) == 4 and {(None, a), (5, d), (3, c + " end")} < set(got)


def test_stored_tables_are_never_gathered_for_a_join(spark):
    # Made-up pairs: their compressed files are far smaller than their rows.
    sets = store(spark.range(3).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("digest"), F.sequence(F.lit(1), F.lit(9)).alias("shingles")))
    pairs = store(sets.select(F.col("digest").alias("a")).crossJoin(sets.select(F.col("digest").alias("b"))).where("a < b"))
    found = near_duplicates.verify(pairs, sets, 0.8)
    assert found.count() == 3
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.group_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def removed_directly(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for at, g in enumerate(gone) if g and (at == 0 or not gone[at - 1]))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_a_direct_search(spark):
    rng = random.Random(5)
    passages = [prose(rng, 90) for _ in range(4)]
    texts = [None, "", "a" * 3000, "ab" * 900, "x" * 99, "x" * 100, "x" * 100, "é" * 200]
    for _ in range(150):
        at = rng.randrange(200)
        part = rng.choice(passages)[at : at + rng.randrange(60, 250)]
        texts.append(rng.choice(["", "for " * rng.randrange(60), prose(rng, 20)]) + part + rng.choice(["", prose(rng, 9)]))
    got = repeated_passages.remove_repeats(documents(spark, texts)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == removed_directly(texts)


def test_repeats_among_rows_with_shared_or_missing_ids(spark):
    rng = random.Random(12)
    passage, clean = prose(rng, 60), prose(rng, 60)
    rows = [(7, clean), (7, "so " + passage), (None, passage + " end"), (None, clean), (9, passage)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    removed = sorted((r["doc_id"] is None, r["n_bytes"], r["n_removed"]) for r in got)
    p, c = len(passage), len(clean)
    assert removed == sorted([(False, c, 0), (False, p + 3, 0), (True, p + 4, p), (True, c, c), (False, p, p)])


def test_least_distance_to_a_part():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randrange(1, 9), rng.randrange(0, 15)))
        row = [0] * (len(text) + 1)
        for char in item:
            new = [row[0] + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (char != other), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.distance_within(item, text, 99)[0] == min(min(row), len(item))


def test_short_items_are_found_word_for_word():
    rng = random.Random(11)
    items = [prose(rng, 1 + i % 29) for i in range(290)]
    texts = [f"{prose(rng, 90)} {item} {prose(rng, 90)}" for item in items]
    index = decontamination.BenchmarkIndex(list(enumerate(items)), 0.8)
    exact = {(row, item) for row, item, distance, _ in index.search(pa.array(texts)) if distance == 0}
    assert {(i, i) for i in range(290)} <= exact


@pytest.mark.parametrize("edits", [0, 2])
def test_benchmark_items_are_found_in_documents(spark, edits):
    rng = random.Random(7)
    items = [prose(rng, 40) for _ in range(10)]
    texts = [None, "", "the " * 500]
    for item in items:
        words = item.split()
        for _ in range(edits):
            words[rng.randrange(40)] = "other"
        texts += [prose(rng, 300) + ". " + " ".join(words).upper() + " " + prose(rng, 50), prose(rng, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(3 + 2 * i, i) for i in range(10)}
    assert decontamination.find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0
