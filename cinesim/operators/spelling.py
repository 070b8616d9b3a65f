"""Titles that are spelt almost like another one.

When a title is cut into one piece more than the edits allowed, every title within that
many edits contains at least one of the pieces unchanged, moved by no more places than
there are edits.  So misspelt titles meet item titles on equal pieces, and only these
pairs are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesim.operators.partitioning import split_join
from cinesim.operators.requests import fold_title
from cinesim.sources.store import write_table

MAX_EDITS = 2


def _piece(text: str, start: Column, end: Column) -> Column:
    """Key of the characters from ``start`` to before ``end``, for pieces of titles with ``size`` characters."""
    return F.xxhash64("size", "part", F.col(text).substr(start + 1, end - start)).alias("piece")


def close_spellings(asked: DataFrame, known: DataFrame, work_dir: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """``asked, known, edits`` for the distinct texts of two one-column tables that are at most ``max_edits`` apart."""
    parts = max_edits + 1
    start, end = (F.floor(F.col("size") * p / parts).cast("int") for p in (F.col("part"), F.col("part") + 1))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    own = known.select("known", F.char_length("known").alias("size")).select("*", every_part).select(_piece("known", start, end), "known")

    length = F.char_length("asked")
    sizes = F.explode(F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)).alias("size")
    cut = asked.select("asked", sizes).select("*", every_part).select("*", start.alias("start"), end.alias("end"))
    moved = cut.select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("by"))
    inside = moved.where((F.col("start") + F.col("by") >= 0) & (F.col("end") + F.col("by") <= length))
    sent = inside.select(_piece("asked", F.col("start") + F.col("by"), F.col("end") + F.col("by")), "asked").distinct()

    own, sent = write_table(own, f"{work_dir}/item-pieces"), write_table(sent, f"{work_dir}/sent-pieces")
    rows = [t.groupBy("piece").agg(F.count(F.lit(1)).alias(c)) for t, c in ((sent, "left_rows"), (own, "right_rows"))]
    met = split_join(sent, own, "piece", rows[0].join(rows[1], "piece"))
    return met.withColumn("edits", F.levenshtein("asked", "known", max_edits)).where("edits >= 0").select("asked", "known", "edits").distinct()


def nearest_titles(sent: DataFrame, item_titles: DataFrame, work_dir: str, max_edits: int = MAX_EDITS) -> DataFrame:
    """``title, suggested_title, edits``: for each title that no item carries, the item titles nearest in spelling.

    Case and white space at the ends don't count as edits.  All titles at the smallest distance are
    returned; a title without one within ``max_edits`` has no row.
    """
    titles = item_titles.where(F.col("title").isNotNull()).select("title").distinct()
    failed = sent.where(F.col("title").isNotNull()).select("title").distinct().join(titles, "title", "left_anti")
    failed = write_table(failed.select("title", fold_title(F.col("title")).alias("asked")), f"{work_dir}/failed")
    titles = write_table(titles.select(F.col("title").alias("suggested_title"), fold_title(F.col("title")).alias("known")), f"{work_dir}/titles")
    close = close_spellings(failed.select("asked").distinct(), titles.select("known").distinct(), work_dir, max_edits)
    nearest = close.withColumn("_place", F.rank().over(Window.partitionBy("asked").orderBy("edits"))).where("_place = 1")
    return failed.join(nearest, "asked").join(titles, "known").select("title", "suggested_title", "edits")
