"""Hard negatives, common lines and resampling against direct computations on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotcast.llm import common_lines, hard_negatives, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), (centres[i % 4] + rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[1][2]) for i in range(20)]
    odd = [(2000, None, rows[0][2]), (None, 1, rows[0][2]), (2001, 1, None), (2002, 1, [0.1, None, 0.1, 0.1, 0.1, 0.1])]
    odd += [(2003, 1, [float("nan")] * 6), (2004, 1, [float("inf")] * 6), (2010, 2, [1.0, 2.0]), (2011, 3, []), rows[7], rows[8]]
    return rows, odd


def best_negatives(rows, is_anchor):
    vectors = {i: np.floor(np.array(v) * hard_negatives.SCALE).astype(int) for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    found = set()
    for anchor in filter(is_anchor, vectors):
        scores = {i: int(v @ vectors[anchor]) for i, v in vectors.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * p <= 100 * scores[i] <= 90 * p][:10]
            found |= {(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("cell_rows, cell_anchors", [(1024, 4096), (50, 7)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, cell_rows, cell_anchors):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell_anchors)
    rows, odd = made_up_vectors()
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("size", F.lit("x"))
    single = [(i, label, np.array(v, np.float32).tolist()) for i, label, v in rows]
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = best_negatives(single, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, mined.collect())) == sorted(want)


def test_hard_negatives_without_anchors_or_rows(spark):
    rows, _ = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_bounds_rule_rows_out(spark):
    rng = np.random.default_rng(1)
    anchors = np.array([[1000, 0], [1001, 0], [1000, 1]])
    rows = rng.integers(-500, 500, (1000, 2))
    parents = np.array([-1, 0, 0])
    wanted = lambda i, low, high: np.flatnonzero(high >= 400_000)
    for i, picked, scores in hard_negatives._scores(rows, anchors, parents, wanted):
        exact = rows @ anchors[i]
        assert set(np.flatnonzero(exact >= 400_000)) <= set(picked) and len(picked) < 200
        assert (scores == exact[picked]).all()


def made_up_documents():
    rng = random.Random(4)
    shared = ["Home | About", "  home | about\t", "ÄÖ Licence\r", "äö licence", "", "  ", "x"]
    texts = ["\n".join(rng.choices(shared + [f"line {rng.randrange(90)}" for _ in range(5)], k=rng.randrange(1, 9))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "x", "unique", "x\n" * 3000, texts[0], "a\0b\nC"]
    rows = [(i, text) for i, text in enumerate(texts)]
    return rows + [(None, texts[1]), (3, texts[2]), rows[5], rows[5]]


def without_common(texts, min_documents, min_chars):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holding = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or holding[key(line)] < min_documents]
        yield "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches, min_documents, min_chars", [(1, 10, 1), (9, 10, 1), (6, 3, 5), (2, 2, 0)])
def test_common_lines_equal_a_direct_count(spark, batches, min_documents, min_chars):
    rows = made_up_documents()
    tables = [
        spark.createDataFrame(rows[i::batches], "doc_id long, text string").withColumn("lines", F.lit(1)).withColumn("lost", F.lit(1))
        for i in range(batches)
    ]
    kept = common_lines.drop_common_lines(tables, min_documents, min_chars).collect()
    want = [(i, *rest) for (i, _), rest in zip(rows, without_common([t for _, t in rows], min_documents, min_chars))]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)


def test_runs_are_merged_level_by_level(spark):
    runs = common_lines.LineRuns(min_documents=3)
    batch = spark.createDataFrame([(1, "a\nb"), (2, "a")], "doc_id long, text string")
    for _ in range(5):
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 1]
    # Both lines were known to be common when the last batch came, so it added nothing.
    assert runs.levels[0][0].count() == 0 and runs.common().count() == 2


def test_no_documents_lose_no_lines(spark):
    assert common_lines.drop_common_lines([spark.createDataFrame([], "doc_id long, text string")]).count() == 0


def direct_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


WORD_TEXTS = ["One two, ÉTÉ two", None, "", "...", "x" * 50, "a\0b c", "日本語 テキスト 7", "end", "start " * 40]


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
@pytest.mark.parametrize("longest", [1, 3])
def test_runs_of_words_stay_within_their_text(monkeypatch, block, longest):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    found = Counter()
    for owners, hashes in resampling.hashed_runs([(t or "").encode() for t in WORD_TEXTS], longest, 1000):
        found.update(zip(owners.tolist(), hashes.tolist()))
    assert found == Counter((i, zlib.crc32(r.encode()) % 1000) for i, t in enumerate(WORD_TEXTS) for r in direct_runs(t, longest))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_direct_computation(spark, longest):
    rng = random.Random(8)
    words = ["parser", "Table", "query", "river", "été", "9"]
    rows = [(i, " ".join(rng.choices(words[i % 3 :], k=rng.randrange(60)))) for i in range(400)]
    rows += [(500 + i, text) for i, text in enumerate(WORD_TEXTS)]
    target = ["query table query", None, "parser été"]
    s, t = Counter(), Counter()
    bucket = lambda run: zlib.crc32(run.encode()) % 50
    s.update(bucket(r) for _, text in rows for r in direct_runs(text, longest))
    t.update(bucket(r) for text in target for r in direct_runs(text, longest))
    n_s, n_t = sum(s.values()) + 50, sum(t.values()) + 50
    want = []
    for i, text in rows:
        runs = [bucket(r) for r in direct_runs(text, longest)]
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([i, len(runs), weight, score, None, len(direct_runs(text, 1))])
    fits = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fits[: len(fits) * 30 // 100], 1):
        row[4] = rank
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("band", F.lit(1))
    drawn = resampling.resample(documents, spark.createDataFrame([(x,) for x in target], "text string"), 30, 20, longest, 50, 7)
    assert sorted(map(tuple, drawn.collect())) == sorted(tuple(r[:5]) for r in want)


def test_resampling_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    text = "word " * 30
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    drawn = resampling.resample(rows, empty, share=100).collect()
    assert len(drawn) == 4 and sorted(r["rank"] or 0 for r in drawn) == [0, 1, 2, 3]
