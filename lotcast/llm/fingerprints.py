"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table over the digests of a text's paragraphs.
Every digest is added to one cell in each of ``HASHES`` rows; a cell keeps a count and the
exclusive or of its digests and of their checks. Subtracting two tables cancels the shared
paragraphs. A cell left with a single digest gives it away; removing that digest from its
other cells frees more, until the table is empty. If some cells stay full, the tables
were too small for the difference, and larger ones are compared. All of it is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.personal_data import bind
from lotcast.llm.storage import store

# Longest paragraph; longer lines count as several.
PARAGRAPH_CHARS = 256
HASHES, WIDTH = 4, 8
# Differences that one table is expected to give back, and its rounds of peeling.
CAPACITY, ROUNDS = 8, 8

CELL_TYPE = "struct<n:int,digests:bigint,checks:int>"
NO_DIGESTS = "array<bigint>"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text. Null counts as empty."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def cell_bits() -> Column:
    """For every cell, which bits of a digest it looks at (``mask``) and their value (``bits``)."""
    return F.array(
        *[
            F.struct(F.lit((WIDTH - 1) << shift).cast("long").alias("mask"), F.lit(value << shift).cast("long").alias("bits"))
            for shift in range(0, 3 * HASHES, 3)
            for value in range(WIDTH)
        ]
    )


def _of_cell(digests: Column, cell: Column) -> Column:
    return F.filter(digests, lambda d: d.bitwiseAND(cell["mask"]) == cell["bits"])


def _xor(values: Column, zero: Column) -> Column:
    return F.aggregate(values, zero, lambda so_far, value: so_far.bitwiseXOR(value))


def _cell(digests: Column) -> Column:
    return F.struct(
        F.size(digests).alias("n"),
        _xor(digests, F.lit(0).cast("long")).alias("digests"),
        _xor(F.transform(digests, lambda d: F.hash(d)), F.lit(0)).alias("checks"),
    )


def lookup_table(digests: Column) -> Column:
    """The cells of one table over an array of digests."""
    return bind(digests, lambda digests: F.transform(cell_bits(), lambda cell: bind(_of_cell(digests, cell), _cell)))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] - y["n"]).alias("n"),
            x["digests"].bitwiseXOR(y["digests"]).alias("digests"),
            x["checks"].bitwiseXOR(y["checks"]).alias("checks"),
        ),
    )


def peel(cells: Column) -> Column:
    """``(cells, added, removed)``: what is left of a difference and the digests it gave back."""
    start = F.struct(cells.alias("cells"), F.array().cast(NO_DIGESTS).alias("added"), F.array().cast(NO_DIGESTS).alias("removed"))

    def single(cells: Column, n: int) -> Column:
        alone = F.filter(cells, lambda c: (c["n"] == n) & (F.hash(c["digests"]) == c["checks"]))
        return F.array_distinct(F.transform(alone, lambda c: c["digests"]))

    def take(cell: Column, bits: Column, added: Column, removed: Column) -> Column:
        def change(mine: Column) -> Column:
            both = F.concat(mine["added"], mine["removed"])
            changed = F.struct(
                (cell["n"] - F.size(mine["added"]) + F.size(mine["removed"])).alias("n"),
                _xor(both, cell["digests"]).alias("digests"),
                _xor(F.transform(both, lambda d: F.hash(d)), cell["checks"]).alias("checks"),
            )
            return F.when((F.size(mine["added"]) == 0) & (F.size(mine["removed"]) == 0), cell).otherwise(changed)

        return bind(F.struct(_of_cell(added, bits).alias("added"), _of_cell(removed, bits).alias("removed")), change)

    def round_of(state: Column, _: Column) -> Column:
        found = F.struct(single(state["cells"], 1).alias("added"), single(state["cells"], -1).alias("removed"))
        return bind(
            found,
            lambda f: F.when(F.size(f["added"]) + F.size(f["removed"]) == 0, state).otherwise(
                F.struct(
                    F.zip_with(state["cells"], cell_bits(), lambda c, bits: take(c, bits, f["added"], f["removed"])).alias("cells"),
                    F.concat(state["added"], f["added"]).alias("added"),
                    F.concat(state["removed"], f["removed"]).alias("removed"),
                )
            ),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_of)


def fingerprint(digests: Column) -> Column:
    """A table over all digests as text, one ``count.digests.checks`` for each cell."""
    written = F.transform(lookup_table(digests), lambda c: F.concat_ws(".", c["n"], F.hex(c["digests"]), F.hex(c["checks"])))
    return F.array_join(written, "-")


def _share_out(tables: DataFrame, bits: str) -> DataFrame:
    """One row for each value of the next ``bits`` hash bits, with the digests that have it."""
    shares = tables.withColumn("bits", F.expr(bits)).withColumn("share", F.explode(F.expr("sequence(0L, shiftleft(1L, bits) - 1)")))
    own = lambda d: F.expr("shiftleft(1L, bits) - 1").bitwiseAND(F.call_function("shiftrightunsigned", d, F.col("used"))) == F.col("share")
    sides = [F.filter(F.col(side), own).alias(side) for side in ("a", "b")]
    return shares.select("pair", "more", *sides, (F.col("used") + F.col("bits")).alias("used"))


def _split_further(tables: DataFrame) -> DataFrame:
    """Share the digests of each table that stayed full among as many as they could need.

    Every share looks through all digests it is taken from, so they are shared out in two
    steps: a long text with ``n`` digests then takes about ``n ** 1.5`` looks, not ``n ** 2``.
    """
    needed = F.ceil(F.log2((F.size("a") + F.size("b")) / F.lit(CAPACITY)))
    wider = tables.withColumn("more", F.greatest(needed, F.lit(1)).cast("int"))
    return _share_out(_share_out(wider, "cast(more - more div 2 as int)"), "cast(more div 2 as int)").select("pair", "a", "b", "used")


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """``pairs`` (digest arrays ``a`` and ``b``) with the digests only ``b`` has (``added``) and only ``a`` has (``removed``).

    Each pair is first compared with one table a side. Tables that stay full are made anew,
    larger: their digests are shared out by further hash bits, until every difference is
    resolved. Only what failed is repeated, so the work follows the size of the difference.
    """
    keyed = store(pairs.withColumn("pair", F.monotonically_increasing_id()))
    tables, found = keyed.select("pair", "a", "b", F.lit(3 * HASHES).alias("used")), None
    while True:
        tried = tables.withColumn("peeled", peel(subtract(lookup_table(F.col("b")), lookup_table(F.col("a")))))
        full = F.exists("peeled.cells", lambda c: (c["n"] != 0) | (c["digests"] != 0))
        tried = store(tried.select("pair", "a", "b", "used", full.alias("full"), "peeled.added", "peeled.removed"))
        done = tried.where("not full").select("pair", "added", "removed")
        found = done if found is None else found.union(done)
        tables = tried.where("full")
        if tables.isEmpty():
            break
        tables = _split_further(tables)
    sides = [F.flatten(F.collect_list(side)).alias(side) for side in ("added", "removed")]
    return keyed.join(found.groupBy("pair").agg(*sides), "pair").drop("pair")


def likeness() -> Column:
    """Share of the paragraphs of ``a`` and ``b`` that are common to both; 1 for two empty texts."""
    total = F.size("a") + F.size("b")
    return F.when(total == 0, 1.0).otherwise((total - F.size("added") - F.size("removed")) / total)
