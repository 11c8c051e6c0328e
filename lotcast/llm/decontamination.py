"""Benchmark passages in documents, found through edit distance and verified exactly.

The CGK embedding reads a sequence with a random walk: at every step it writes the current
symbol down and, by a random bit that depends on the step and the symbol, moves on or
reads it again. Two sequences at a small edit distance fall back into step and write
mostly equal outputs, so edit distance becomes Hamming distance. Here the symbols are
words. Windows start at words picked by their hash, in items and documents
alike, and reach over a short item's length; repeated samples of the outputs' places serve as keys. Places
where a document shares a key with an item are compared with it character by character.
A walk can leave a short item for the text after it, so short items are also looked up by
runs of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.text_blocks import BASE, hash_words, text_blocks

SIMILARITY = 0.8
# Every run of so many words has at least one that starts a window.
ANCHOR_RUN = 6
# Steps of the walk, samples of its outputs, and places in each sample.
STEPS, SAMPLES, SAMPLED = 24, 12, 5
# Items with fewer words can end before a window does.
SHORT_WORDS = STEPS + ANCHOR_RUN
# Least share and number of equal outputs for which a shared key leads to a comparison of characters.
AGREEMENT, LEAST_EQUAL = 0.4, 4
# Benchmark text that one broadcast holds; a larger benchmark is searched in several passes.
BLOCK_BYTES = 8 << 20


def _samples() -> np.ndarray:
    rng = np.random.default_rng(20)
    return np.sort([rng.choice(STEPS, SAMPLED, replace=False) for _ in range(SAMPLES)], axis=1)


def window_starts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words with the least hash in some run of ``ANCHOR_RUN`` words, or in a shorter row."""
    best = np.arange(len(hashes))
    for gap in range(1, min(ANCHOR_RUN, len(hashes))):
        other = np.arange(gap, len(hashes))
        better = (rows[gap:] == rows[:-gap]) & (hashes[gap:] < hashes[best[:-gap]])
        best[:-gap][better] = other[better]
    full = np.ones(len(hashes), bool)
    full[-(ANCHOR_RUN - 1) :] = False
    full[: -(ANCHOR_RUN - 1)] = rows[ANCHOR_RUN - 1 :] == rows[: -(ANCHOR_RUN - 1)]
    full |= np.append(True, rows[1:] != rows[:-1])
    return np.unique(best[full])


def walk(hashes: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start words of the windows of all rows, their ``STEPS`` outputs and ``SAMPLES`` keys.

    The walk stops at the row's last word, which it then repeats.
    """
    starts = window_starts(hashes, rows) if len(hashes) else np.zeros(0, np.int64)
    ends = bounds[rows[starts] + 1] - 1
    at = starts.copy()
    outputs = np.empty((STEPS, len(starts)), np.uint64)
    for step in range(STEPS):
        outputs[step] = hashes[at]
        at = np.minimum(at + ((outputs[step] >> np.uint64(8 + step)) & np.uint64(1)).astype(np.int64), ends)
    keys = np.empty((SAMPLES, len(starts)), np.uint64)
    for i, places in enumerate(_samples()):
        keys[i] = i + 1
        for place in places:
            keys[i] = keys[i] * np.uint64(0x9E3779B97F4A7C15) + outputs[place]
            keys[i] ^= keys[i] >> np.uint64(29)
    return starts, outputs, keys


def run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """One key for every run of ``size`` words, a power of two."""
    step = 1
    while step < size:
        hashes = hashes[:-step] * np.uint64((2 * step + 1) * BASE % (1 << 64)) + hashes[step:]
        step *= 2
    return hashes


def run_size(words: int) -> int:
    """Words in the runs of a short item: one changed word leaves a run whole, from four words on."""
    return 1 << (max(words // 2, min(words, 2)).bit_length() - 1)


def distance_within(item: str, text: str, most: int) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends.

    Bit-parallel: one step per character of ``text``. Above ``most`` the distance is ``most + 1``.
    """
    size = len(item)
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | (1 << i)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = min(size, most + 1), 0
    for i, char in enumerate(text):
        equal = masks.get(char, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        rise = minus | ~(across | plus) & full
        fall = plus & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus = fall | ~(vertical | rise) & full
        minus = rise & vertical
        if score < best:
            best, end = score, i + 1
    return best, end


class BenchmarkIndex:
    """Keys of the windows of some benchmark items, ready to search texts for them."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.items, self.similarity = items, similarity
        block = next(text_blocks(pa.array([text for _, text in items], pa.string()), block_bytes=1 << 40))
        words = hash_words(block)
        rows = words.rows
        starts, self.outputs, keys = walk(words.hashes, words.bounds, rows)
        # A window at an item's very end holds too few words to tell; the first one always stays.
        whole = words.bounds[rows[starts] + 1] - starts >= STEPS // 2
        whole |= np.append(True, rows[starts][1:] != rows[starts][:-1])[: len(starts)]
        starts, self.outputs, keys = starts[whole], self.outputs[:, whole], keys[:, whole]
        self.fresh = np.append(np.ones((1, len(starts)), bool), self.outputs[1:] != self.outputs[:-1], axis=0)
        self.owners = rows[starts]
        self.places = words.starts[starts] - block.offsets[self.owners]
        order = np.argsort(keys.reshape(-1), kind="stable")
        self.keys, self.windows = keys.reshape(-1)[order], order % max(len(starts), 1)
        # A small table of key beginnings turns most windows away without a search.
        self.known = np.zeros(1 << 22, bool)
        self.known[self.keys >> np.uint64(42)] = True
        self._index_runs(block, words)

    def _index_runs(self, block, words) -> None:
        """For each size of run: sorted keys of the short items, their items and places."""
        counts, rows = np.diff(words.bounds), words.rows
        sizes = np.array([run_size(n) if 0 < n < SHORT_WORDS else 0 for n in counts.tolist()], np.int64)
        self.runs, self.known_runs = {}, np.zeros(1 << 22, bool)
        for size in np.unique(sizes[sizes > 0]).tolist():
            keys = run_keys(words.hashes, size)
            first = np.arange(len(keys))
            first = first[(sizes[rows[first]] == size) & (first + size <= words.bounds[rows[first] + 1])]
            first = first[np.argsort(keys[first], kind="stable")]
            self.runs[size] = keys[first], rows[first], words.starts[first] - block.offsets[rows[first]]
            self.known_runs[keys[first] >> np.uint64(42)] = True

    def _short_candidates(self, block, words, rows: np.ndarray) -> Iterator[np.ndarray]:
        """``(row, item, place // 64)`` wherever a text has a run of a short item."""
        for size, (known, owners, places) in self.runs.items():
            keys = run_keys(words.hashes, size)
            hits = np.flatnonzero(self.known_runs[keys >> np.uint64(42)])
            low, high = np.searchsorted(known, keys[hits], "left"), np.searchsorted(known, keys[hits], "right")
            sizes = high - low
            entry = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            word = np.repeat(hits, sizes)
            begin = words.starts[word] - block.offsets[rows[word]] - places[entry]
            yield np.stack([rows[word], owners[entry], begin // 64], axis=1)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item, distance, end of the passage)`` for every item found in a text."""
        for block in text_blocks(texts):
            words = hash_words(block)
            rows = words.rows
            starts, outputs, keys = walk(words.hashes, words.bounds, rows)
            if not len(starts):
                continue
            hits = np.flatnonzero(self.known[keys >> np.uint64(42)].reshape(-1))
            flat = keys.reshape(-1)[hits]
            low, high = np.searchsorted(self.keys, flat, "left"), np.searchsorted(self.keys, flat, "right")
            hits, low, sizes = hits[high > low], low[high > low], (high - low)[high > low]
            entry = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            pairs = np.unique(np.stack([np.repeat(hits % len(starts), sizes), self.windows[entry]], axis=1), axis=0)
            # Only steps that read a new word count, or frequent words would agree too often.
            fresh = self.fresh[:, pairs[:, 1]]
            equal = ((outputs[:, pairs[:, 0]] == self.outputs[:, pairs[:, 1]]) & fresh).sum(axis=0)
            window, own = pairs[equal >= np.clip(AGREEMENT * fresh.sum(axis=0), np.minimum(LEAST_EQUAL, fresh.sum(axis=0)), None)].T
            word = starts[window]
            # Where the item would begin; candidates near each other are one.
            begin = words.starts[word] - block.offsets[rows[word]] - self.places[own]
            candidates = [np.stack([rows[word], self.owners[own], begin // 64], axis=1), *self._short_candidates(block, words, rows)]
            yield from self._verified(block, np.unique(np.concatenate(candidates), axis=0))

    def _verified(self, block, candidates: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, owner, near in candidates.tolist():
            item = self.items[owner][1]
            most = int((1 - self.similarity) * len(item))
            if best.get((row, owner), (most + 1,))[0] == 0:
                continue
            text = block.data[block.offsets[row] : block.offsets[row + 1]]
            slack = 64 + most * 4
            first, last = max(near * 64 - slack, 0), near * 64 + 64 + len(item.encode()) + slack
            part = text[first:last].tobytes().decode("utf-8", "ignore")
            exact = part.find(item)
            distance, end = (0, exact + len(item)) if exact >= 0 else distance_within(item, part, most)
            if distance <= most and distance < best.get((row, owner), (most + 1,))[0]:
                best[(row, owner)] = (distance, first + end)
        for (row, owner), (distance, end) in best.items():
            yield block.first + row, owner, distance, end


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, distance, similarity)`` for every benchmark item within a document.

    An item counts when some part of the lower-cased text is within ``1 - similarity`` of
    the item's length in edits. Items without words, null texts and empty tables match
    nothing; rows that repeat a ``doc_id`` each give their matches. The benchmark is read
    in blocks of bounded size, so each broadcast is bounded too.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", F.lower(F.trim("text")).alias("text")).distinct()
    found, block, size = [], [], 0
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    for item in items.orderBy("item_id", "text").toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += len(item["text"].encode())
        if size >= BLOCK_BYTES:
            found.append(_search_block(texts, block, similarity))
            block, size = [], 0
    found.append(_search_block(texts, block, similarity))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search_block(texts: DataFrame, items: list[tuple[int, str]], similarity: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(shared.value, similarity) if shared.value else None
        for batch in batches:
            found = list(index.search(batch.column("text"))) if index else []
            rows = [row for row, *_ in found]
            distances = [distance for _, _, distance, _ in found]
            lengths = [len(shared.value[owner][1]) for _, owner, _, _ in found]
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array([shared.value[owner][0] for _, owner, _, _ in found], pa.int64()),
                    pa.array(distances, pa.int64()),
                    pa.array([1 - d / n for d, n in zip(distances, lengths, strict=True)], pa.float64()),
                ],
                names=["doc_id", "item_id", "distance", "similarity"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, item_id long, distance long, similarity double")
