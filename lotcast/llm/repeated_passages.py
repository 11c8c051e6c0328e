"""Removal of passages that already stand earlier in the corpus, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier. The
suffixes of the whole corpus need not meet in one place to find these: two equal strings
share the smallest hash among their ``GRAM``-byte parts, so suffixes are dealt out by it.
Only suffixes whose smallest hash occurs twice are compared. Each task puts its suffixes in
order; in that order, the previous smaller position of a suffix is its earlier match, and
the suffix repeats if the two agree on ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.text_blocks import Block, mix, prefix_hashes, text_blocks

LENGTH, GRAM = 100, 32
POSITION_BITS = np.uint64(22)
# Bytes of suffix text that a task puts in order at once, unless one key alone holds more
# in segments that all differ.
SORT_BYTES = 2 << 20


def window_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive ``LENGTH``-byte strings with the same smallest gram.

    Gives each run's row, first byte in the row, number of strings and gram hash. The last
    of several equal grams counts, so that a text which repeats at once starts new runs.
    """
    none = np.zeros(0, np.int64)
    count = len(block.data) - LENGTH + 1
    if count <= 0:
        return none, none, none, none
    sums, factors = prefix_hashes(block.data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * factors[:-GRAM])
    lowest_bits = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    place = lowest_bits - (np.arange(len(grams), dtype=np.uint64) & lowest_bits)
    least = (grams & ~lowest_bits) | place
    span, wanted = 1, LENGTH - GRAM + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
    starts = np.arange(count)
    rows = np.repeat(np.arange(block.rows), np.diff(block.offsets))[:count]
    whole = starts + LENGTH <= block.offsets[rows + 1]
    starts, rows, least = starts[whole], rows[whole], least[whole]
    if not len(starts):
        return none, none, none, none
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])))
    begins = starts[first]
    # The position bits lead back to the gram, whose full hash is the key.
    behind = (lowest_bits - (least[first] & lowest_bits)).astype(np.int64)
    gram = begins + ((behind - begins) & int(lowest_bits))
    sizes = np.diff(np.append(first, len(starts)))
    return rows[first], begins - block.offsets[rows[first]], sizes, grams[gram].view(np.int64)


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first ``LENGTH`` bytes; suffixes that agree on them tie.

    Ranks of 8 bytes double to 16, 32 and 64 bytes, and two of those overlap to ``LENGTH``.
    """
    padded = np.append(data, np.zeros(LENGTH + 8, np.uint8)).astype(np.uint64)
    ranks = np.zeros(len(data) + LENGTH, np.uint64)
    for i in range(8):
        ranks = (ranks << np.uint64(8)) | padded[i : i + len(ranks)]
    for reach, step in ((8, 8), (16, 16), (32, 32), (64, LENGTH - 64)):
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        shifted = np.append(ranks[step:], np.zeros(step, np.uint64))
        ranks = (ranks << np.uint64(32)) | shifted
    return ranks[: len(data)]


def repeated_windows(segments: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """For the strings of all segments, in order of position: whether one before is equal."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    offsets = np.cumsum([0, *map(len, segments)])[:-1]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ranks = suffix_ranks(data)[np.repeat(offsets, sizes) + within]
    order = np.argsort(ranks, kind="stable")
    # Ties stand in order of position, so the previous smaller position is the neighbour.
    repeated = np.zeros(len(ranks), bool)
    repeated[order[1:]] = ranks[order[1:]] == ranks[order[:-1]]
    return repeated


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("row").to_numpy()
        for block in text_blocks(batch.column("text")):
            rows, begins, sizes, keys = window_runs(block)
            run = (begins << 24) | np.minimum(sizes, (1 << 24) - 1)
            yield pa.record_batch([pa.array(keys), pa.array(texts[rows + block.first]), pa.array(run)], names=["key", "row", "run"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            runs = batch.column("runs")[i].values
            places = runs.field("run").to_numpy()
            begins, sizes = places >> 24, places & ((1 << 24) - 1)
            cut = [text[b : b + n + LENGTH - 1] for b, n in zip(begins.tolist(), sizes.tolist(), strict=True)]
            owner = [pa.repeat(batch.column(c)[i], len(cut)) for c in ("doc_id", "row")]
            yield pa.record_batch(
                [runs.field("key"), *owner, pa.array(begins), pa.array(sizes), pa.array(cut, pa.binary())],
                names=["key", "doc_id", "row", "start", "size", "segment"],
            )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of segments that arrive in order of key and position."""
    held: list[pa.RecordBatch] = []

    def resolve(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, starts = batch.column("size").to_numpy(), batch.column("start").to_numpy()
        repeated = repeated_windows(batch.column("segment").to_pylist(), sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner, at = owner[repeated], at[repeated]
        first = np.append(True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)]
        last = np.append(first[1:], True)[: len(at)]
        texts = batch.column("row").take(pa.array(owner[first]))
        return pa.record_batch([texts, pa.array(at[first]), pa.array(at[last] + LENGTH)], names=["row", "start", "end"])

    def columns(batch: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
        starts = batch.column("start").to_numpy()[rows]
        ends = starts + batch.column("size").to_numpy()[rows] - 1 + LENGTH
        return pa.record_batch([batch.column("row").take(pa.array(rows)), pa.array(starts), pa.array(ends)], names=["row", "start", "end"])

    def gather() -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """The first of all equal segments held, and the spans of the others, which repeat whole."""
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        codes = whole.column("segment").dictionary_encode().indices.to_numpy()
        firsts = np.sort(np.unique(codes, return_index=True)[1])
        return whole.take(pa.array(firsts)), columns(whole, np.setdiff1d(np.arange(len(codes)), firsts))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.column("segment").nbytes for b in held) < SORT_BYTES:
            continue
        whole, copies = gather()
        yield copies
        keys = whole.column("key").to_numpy()
        complete = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if complete:
            yield resolve(whole.slice(0, complete))
        held = [whole.take(pa.array(np.arange(complete, len(keys))))]
    if held:
        whole, copies = gather()
        yield copies
        yield resolve(whole)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copied, spans in zip(*[batch.column(c).to_pylist() for c in ("text", "copied", "spans")], strict=True):
            data = text.encode()
            if copied and len(data) >= LENGTH:
                spans = [{"start": 0, "end": len(data)}]
            kept, at, n_spans = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not n_spans:
                    kept.append(data[at : span["start"]])
                    n_spans += 1
                at = max(at, span["end"])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.record_batch(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes). "Earlier" is a smaller ``doc_id``, or
    an earlier start in the same document. A null text counts as empty. Rows without an id come
    last; among rows that share an id, or have none, one counts as the earlier. An empty table
    gives no rows.
    """
    # Texts are dealt out by row once; all that follows reads them from there.
    row = F.monotonically_increasing_id().alias("row")
    texts = documents.select(row, "doc_id", F.coalesce("text", F.lit("")).alias("text")).repartition("row")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    firsts = texts.groupBy(F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")).agg(F.min(order).alias("first"))
    firsts = firsts.select("first.row")

    # Copies of a whole text go as a whole; only the first of them is searched. A semi join would
    # move below the exchange of the texts, which then served this step alone.
    runs = texts.join(firsts.hint("shuffle_hash"), "row").mapInArrow(_runs, "key long, row long, run long")
    met = runs.withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1")
    per_text = met.groupBy("row").agg(F.collect_list(F.struct("key", "run")).alias("runs"))
    segments = texts.join(per_text.hint("shuffle_hash"), "row").mapInArrow(
        _segments, "key long, doc_id long, row long, start long, size long, segment binary"
    )
    ordered = segments.repartition("key").sortWithinPartitions("key", F.isnull("doc_id"), "doc_id", "row", "start")
    spans = ordered.mapInArrow(_spans, "row long, start long, end long")
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    removed = firsts.withColumn("copied", F.lit(False)).join(spans, "row", "left")
    marked = texts.join(removed.hint("shuffle_hash"), "row", "left").withColumn("copied", F.coalesce("copied", F.lit(True)))
    return marked.mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
