"""Edited versions of documents: each text runs over into the one after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.fingerprints import paragraph_digests
from lotcast.llm.storage import store

# Documents whose ids fall in one stretch are put in order together.
STRETCH_ROWS = 4096


def splice_next(documents: DataFrame) -> DataFrame:
    """Every document with an edited text: its second half gives way to the next document.

    The next document has the next smaller ``doc_id``; after the smallest comes the
    largest. The last ``floor(n_chars / 2)`` code points are replaced by the first as many
    of the next text, or by all of it if it is shorter. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256`` and the paragraph digests of the text (``own``), the edited text
    (``edited``) and the next text (``following``). Null texts count as empty; rows without
    an id are ordered last, and rows that repeat one by their text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"))
    bounds = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max((bounds[1] - bounds[0] + 1) * STRETCH_ROWS // bounds[2], 1) if bounds[0] is not None else 1
    lowest = (bounds[0] or 0) - width
    rows = rows.withColumn("stretch", F.floor((F.coalesce("doc_id", F.lit(lowest)) - F.lit(lowest)) / width))
    rows = rows.withColumn("own", paragraph_digests(F.col("text")))

    order = Window.partitionBy("stretch").orderBy(F.desc("doc_id"), F.desc("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.struct("text", "own")
    ordered = rows.withColumn("place", F.row_number().over(order)).withColumn("next", F.lead(following).over(order))

    # The last row of a stretch goes on with the first row of the next stretch that has any.
    stretches = rows.groupBy("stretch").agg(F.max(F.struct("doc_id", "text", "own")).alias("top"))
    stretches = store(stretches.select("stretch", F.struct("top.text", "top.own").alias("top")))
    down = Window.orderBy(F.desc("stretch"))
    names = stretches.select("stretch", F.lead("stretch").over(down).alias("after"), F.max("stretch").over(Window.partitionBy()).alias("highest"))
    links = names.select("stretch", F.coalesce("after", "highest").alias("after"))
    tops = links.join(stretches.withColumnRenamed("stretch", "after"), "after").select("stretch", "top")

    joined = ordered.join(tops, "stretch").withColumn("next", F.coalesce("next", "top"))
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.left(F.col("next.text"), half))
    spliced = joined.select("doc_id", F.length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"), edited.alias("edited"))
    return spliced.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", paragraph_digests(F.col("edited")).alias("edited"), "following"
    )
