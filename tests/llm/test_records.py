"""Personal data, tokens, fingerprints, shards, scores and fixity on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotcast.llm import bpe, fingerprints, fixity, personal_data, quality, queries, sharding, toxicity, versions

# Made-up personal data.
PARTS = ["a@b.co", "_x@d.ef", "@", ".", "1.2.3.4", "255.0.0.256", "0001.2.3.004", "+49 (0)30 123456-7", "-", "9", " é", "😀"]
PARTS += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1", "12345678901234567890", "GB82 WEST 1234 5698 7654 32", "\n", "("]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(3)
    texts = [None, "", "a" * 20000, "1" * 20000, "a@b.c " * 3000] + ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(800)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit(1)).withColumn("spans", F.lit(2))
    found = personal_data.find_personal_data(rows).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    for row in found.collect():
        text = row["text"] or ""
        want = sorted(
            (m.start(), rank, m.end())
            for rank, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if valid(kind, m.group())
        )
        assert [(s["start"], s["rank"], s["end"]) for s in row["spans"] if s["kind"] in PATTERNS] == want
        assert row["email"] == 1 and (row["clean"] == row["text"]) == (not row["spans"])


def test_account_numbers_need_a_checksum_and_national_ids_context(spark):
    # Made-up numbers; the first is a well-known example.
    texts = ["iban GB82 WEST 1234 5698 7654 32", "iban GB83 WEST 1234 5698 7654 32", "her ssn is 078-05-1120", "part 078-05-1120"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["spans"] if s["kind"] not in PATTERNS] for r in found] == [["iban"], [], ["national_id"], []]


def test_context_and_length_hold_beside_other_matches(spark):
    # Made-up numbers; the account numbers are well-known examples.
    texts = ["SSN 078-05-1120, 219-09-9999", "ssn" + " 078-05-1120" * 5, "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "NO93 8601 1117 947 OSLO"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).orderBy("doc_id").collect()
    spans = [[(s["start"], s["end"]) for s in r["spans"] if s["kind"] not in PATTERNS] for r in found]
    assert spans == [[(4, 15), (17, 28)], [(4, 15), (16, 27), (28, 39), (40, 51)], [(0, 29)], [(0, 18)]]


def test_tokens_equal_the_library_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    parts = ["ab", "the", " ", "  ", "\n", " \n", "\x85", "\xa0", "<|endoftext|>", "é", "'s", "'re", "12", "!!", "漢字", "ing", "<|"]
    texts = [None, "", "a" * 5000, " " * 3000] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdehinorst", k=200)) for _ in range(300)]
    vocabulary = bpe.load_vocabulary(spark, path)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.withColumn("ids", bpe.encode(F.col("text"), vocabulary)).withColumn("back", bpe.decode(F.col("ids"), vocabulary))
    tokenizer = Tokenizer.from_file(path)
    for row in rows.collect():
        want = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["back"] == (row["text"] or "")


def test_fingerprints_give_back_the_difference(spark):
    rng = random.Random(2)
    pairs = []
    for i in range(60):
        a = {rng.randrange(-(2**63), 2**63) for _ in range(rng.choice([0, 3, 40, 300]))}
        b = {d for d in a if rng.random() < 0.7} | {rng.randrange(-(2**63), 2**63) for _ in range(rng.choice([0, 2, 50]))}
        pairs.append((i, list(a), list(b)))
    found = fingerprints.differing_paragraphs(spark.createDataFrame(pairs, "doc_id long, a array<long>, b array<long>"))
    rows = found.withColumn("likeness", fingerprints.likeness()).collect()
    assert len(rows) == 60
    for row in rows:
        assert (set(row["added"]), set(row["removed"])) == (set(row["b"]) - set(row["a"]), set(row["a"]) - set(row["b"]))


def test_next_document_ends_the_edited_text(spark):
    texts = {1: "abcdef", 5: "xyz", 7: None, 900000: "é" * 9}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = versions.splice_next(rows).join(rows.select("doc_id"), "doc_id")
    order = sorted(texts, reverse=True)
    want = {}
    for i, doc in enumerate(order):
        text, following = texts[doc] or "", texts[order[(i + 1) % 4]] or ""
        want[doc] = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
    digests = spark.createDataFrame(list(want.items()), "doc_id long, edited string").select("doc_id", F.sha2("edited", 256))
    assert {r[0]: r["edited_sha256"] for r in got.collect()} == {r[0]: r[1] for r in digests.collect()}


def test_fingerprints_keep_rows_with_null_and_repeated_ids(spark, scratch_dir):
    rows = [(None, "a\nb"), (None, "c\nd"), (4, "e\nf"), (4, "same\ntext"), (3, "e\nf")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.version_fingerprints(spark, scratch_dir).select("doc_id", "near_next").collect()
    assert sorted(map(tuple, got), key=str) == [(3, 0.0), (4, 0.0), (4, 1.0), (None, 0.0), (None, 0.0)]


def test_shards_stay_below_their_limit(spark):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(7, "same" * 10)] * 500 + [(None, None), (9999, "y" * 5000)]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2000)
    sizes = shards.groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in sizes) == len(rows) and all(r["bytes"] <= 2000 or r["n"] == 1 for r in sizes)
    names = sorted(r["shard"] for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_toxicity_is_learned_from_other_folds(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = ["w" + str(rng.randrange(300)) for _ in range(60)]
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["badword", "worseword"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, None), (None, "badword")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, documents, known).join(known.dropna(), "doc_id").where("held_out").collect()
    assert len(scored) > 80
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    assert {r["toxicity"] for r in toxicity.score_toxicity(documents, documents, known.limit(0)).collect()} == {0.0}


def test_votes_train_a_scorer(spark):
    rng = random.Random(9)
    prose = lambda: " ".join("w" + str(rng.randrange(200)) for _ in range(80))
    good = [prose() for _ in range(300)]
    bad = [prose().replace(" ", "### ") for _ in range(40)] + [prose().upper().replace(" ", "!! ") for _ in range(40)]
    rows = spark.createDataFrame([*enumerate(good + bad), (900, None)], "doc_id long, text string")
    kept = {r["doc_id"]: r["keep"] for r in quality.score_quality(rows).collect()}
    assert len(kept) == 381
    assert np.mean([kept[i] == (i < 300) for i in range(380)]) > 0.97
    assert quality.score_quality(rows.limit(0)).count() == 0


def test_audit_names_every_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "p" * (i * 37 % 9000)) for i in range(400)] + [(400, None, None)], "page_id long, url string, html string")
    records = fixity.archive_records(pages, 150)
    # Damage made up for the test: one changed byte, one lost record.
    other = records.where("page_id <> 201").withColumn("record", F.when(F.col("page_id") == 17, F.overlay("record", F.lit(b"#"), F.lit(99))).otherwise(F.col("record")))
    found = {(r["page_id"], r["finding"]) for r in fixity.audit(records, other).collect()}
    assert found == {(17, "damaged"), (201, "missing")}
    assert {r["finding"] for r in fixity.audit(other, records).collect()} == {"damaged", "extra"}
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_token_digests_equal_those_of_the_tokenizers_library(spark, scratch_dir):
    # Made-up texts; one names an added token.
    texts = [None, "", "Ünï code\n\n  two  spaces 123", "a\0b\r\n\t", "日本語 😀" * 40, "<|endoftext|> after", "word " * 3000]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[2], "x"), (2, texts[2], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{scratch_dir}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        want.append((i, len(ids), *digests))
    assert sorted(map(tuple, queries.token_digests(spark, scratch_dir).collect()), key=repr) == sorted(want, key=repr)
