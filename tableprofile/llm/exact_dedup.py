"""Exact duplicates by block naming: equal texts, and only those, get the same integer name.

Each text is cut into blocks of fixed size. Sorting the distinct blocks gives
each an integer name; names of neighbouring blocks are paired and the pairs
named in the same way, until one name is left for each document. Names are
given to values, not to hashes, so two different texts never share one.

Texts whose length and fingerprint occur once are unique already and are not
named, so only possible copies are shuffled with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import ascii_lower, stored, text_of


def _named(rows: DataFrame, value: Column) -> DataFrame:
    """``rows`` with ``name``: an integer for each distinct ``value``.

    The distinct values are sorted within hash partitions, and the name is the
    place in that order. Rows of a frequent value meet its name in an ordinary
    join, which Spark splits when one value holds very many rows.
    """
    rows = rows.withColumn("value", value)
    names = rows.select("value").distinct().sortWithinPartitions("value")
    names = stored(names.withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, "value").drop("value")


def block_names(texts: DataFrame, block: int = 8192) -> DataFrame:
    """``row, text`` to ``row, blocks, name``: equal (blocks, name) means equal text.

    An empty text is one empty block. ``row`` must be unique.
    """
    pieces = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    cut = texts.select("row", pieces.alias("pieces")).select("row", F.size("pieces").alias("blocks"),
                                                             F.posexplode("pieces").alias("at", "piece"))
    level = stored(_named(cut, F.col("piece")).select("row", "blocks", "at", "name"), "level")
    whole, longest = level.filter("blocks = 1"), level.agg(F.max("blocks")).first()[0] or 1
    rest = level.filter("blocks > 1")
    while longest > 1:
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = rest.groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            left.alias("left"), right.alias("right"))
        rest = stored(_named(pairs, F.struct("left", "right")).select("row", "blocks", "at", "name"), "level")
        longest = (longest + 1) // 2
    return whole.unionByName(rest).select("row", "blocks", "name")


def mark_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document with the one of its equals that stays.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty. The row with the largest ``doc_id`` stays (null is smallest;
    of repeated rows with that id, one). Adds ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the lower-cased text in UTF-8), and replaces
    columns of those names.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    others = [c for c in documents.columns if c not in (text, *added)]
    rows = documents.select(F.struct(*[documents[c] for c in others]).alias("doc"),
                            ascii_lower(text_of(documents, text)).alias("text"))
    print_of = [F.length("text").alias("length"), F.xxhash64("text").alias("print")]
    light = rows.select("doc", *print_of, F.sha2("text", 256).alias("text_sha256"))
    met = rows.select(*print_of).groupBy("length", "print").count()
    met = stored(met.filter("count > 1").select("length", "print"), "met")
    alone = light.join(met, ["length", "print"], "left_anti").select(
        "doc", F.col("doc")[doc_id].alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    possible = stored(rows.select("doc", "text", *print_of).join(met, ["length", "print"])
                      .select("doc", "text").withColumn("row", F.monotonically_increasing_id()), "possible")
    named = block_names(possible.select("row", "text")).join(
        possible.select("row", "doc", F.sha2("text", 256).alias("text_sha256")), "row")
    named = stored(named, "named")
    groups = named.groupBy("blocks", "name").agg(
        F.max(F.struct(F.col("doc")[doc_id].alias("id"), "row")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    copies = named.join(groups, ["blocks", "name"]).select(
        "doc", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
    return alone.unionByName(copies).select("doc.*", *added)


def drop_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with their columns as they were (see :func:`mark_duplicates`)."""
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("whole"),
                             documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    return mark_duplicates(whole).filter("kept").select("whole.*")
