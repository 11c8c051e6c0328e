"""Lines that many documents share, such as menus and licence notes, and their removal.

The number of documents that hold each line is kept in runs: tables of line hashes in sorted
order, on levels. A new batch of documents leaves out the lines that the runs already know to
be common, and adds the counts of the others as a run of its own. As soon as a level holds
``RUNS_PER_LEVEL`` runs they are merged into one on the next level, so the number of runs
grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.storage import store

MIN_DOCUMENTS, MIN_CHARS = 10, 1
RUNS_PER_LEVEL = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
LINE = ["line_a", "line_b"]
ROW = ["row_a", "row_b"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """By what lines are compared: without white space at both ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() also changes other letters, but is much faster where there are none.
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _digest(names: list[str], *columns: Column | str) -> list[Column]:
    """Two hashes of 64 bits, which together tell any number of values apart."""
    return [F.xxhash64(*columns).alias(names[0]), F.xxhash64(F.lit(names[1]), *columns).alias(names[1])]


class LineRuns:
    """How many documents hold each line, over any number of batches."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS):
        self.min_documents, self.min_chars = min_documents, min_chars
        self.levels: list[list[DataFrame]] = []

    def add(self, documents: DataFrame) -> None:
        """Count a batch of documents, each line once for each document."""
        keys = F.array_distinct(F.transform(lines_of(F.col("text")), line_key))
        lines = documents.select(F.explode(keys).alias("key")).where(F.char_length("key") >= self.min_chars)
        counts = lines.select(*_digest(LINE, "key")).groupBy(*LINE).agg(F.count("*").alias("documents"))
        if self.levels:
            counts = counts.join(self._runs().where(self._is_common()), LINE, "left_anti")
        self._put(counts, 0)

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents hold."""
        return self._merged(self._runs()).where(self._is_common()).select(*LINE)

    def _is_common(self) -> Column:
        return F.col("documents") >= self.min_documents

    def _runs(self) -> DataFrame:
        return reduce(DataFrame.union, [run for level in self.levels for run in level])

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy(*LINE).agg(F.sum("documents").alias("documents"))

    def _put(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(store(counts.sortWithinPartitions(*LINE)))
        if len(runs) == RUNS_PER_LEVEL:
            self.levels[level] = []
            self._put(self._merged(reduce(DataFrame.union, runs)), level + 1)


def without_lines(documents: DataFrame, common: DataFrame) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` of every document, its text without common lines.

    Only hashes travel to the lines' join. A text travels once, to the places of its own lost
    lines, by a hash of its id and content: rows equal in both lose the same lines.
    """
    lines = documents.select(*_digest(ROW, "doc_id", "text"), F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
    lines = lines.select(*ROW, "place", *_digest(LINE, line_key(F.col("line"))))
    lost = lines.join(common, LINE, "left_semi").groupBy(*ROW).agg(F.sort_array(F.collect_set("place")).alias("lost"))

    rows = documents.select(*_digest(ROW, "doc_id", "text"), "doc_id", "text").join(lost, ROW, "left")
    rows = rows.select("doc_id", lines_of(F.col("text")).alias("lines"), F.coalesce("lost", F.array().cast("array<int>")).alias("lost"))

    def stretch(i: Column) -> Column:
        """The lines between two lost ones."""
        first = F.coalesce(F.get("lost", i - 1) + 1, F.lit(0))
        return F.slice("lines", first + 1, F.coalesce(F.get("lost", i), F.size("lines")) - first)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("lost")), stretch))
    return rows.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("lost").cast("long").alias("n_dropped"),
    )


def drop_common_lines(batches: Iterable[DataFrame], min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All documents of all batches without the lines that ``min_documents`` of them share.

    Each batch holds ``doc_id`` and ``text``; other columns are ignored. Every row counts as a
    document, also if its id is missing or repeated. Lines shorter than ``min_chars`` stay. A
    document that loses all lines has an empty text.
    """
    batches = [batch.select("doc_id", "text") for batch in batches]
    runs = LineRuns(min_documents, min_chars)
    for batch in batches:
        runs.add(batch)
    return without_lines(reduce(DataFrame.union, batches), store(runs.common()))
