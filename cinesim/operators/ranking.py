"""Ranking: the k most similar items of a seed.

Order is score descending, then position ascending (a stable sort over
items in position order).  Two ways to drop the seed are offered:

* ``skip="first"`` drops the first entry of that order.  Usually that is the
  seed itself, but an identical item at an earlier position ties with it and
  comes first, and then the seed stays in its own list.
* ``skip="self"`` removes the seed itself and keeps the next k.

Zero scores are ranked too, so a seed always gets ``min(k, N - 1)`` results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 5


def rank_one_seed(scores: DataFrame, seed_pos: int, k: int = DEFAULT_K, skip: str = "first") -> DataFrame:
    """``rank, pos, score`` for one seed from its scores against every item (zeros included).

    ``orderBy(...).limit(k + 1)`` is a distributed top-n, so only ``k + 1`` rows
    per task are merged.
    """
    cands = scores
    keep = k + 1
    if skip == "self":
        cands = scores.where(F.col("pos") != F.lit(seed_pos))
        keep = k
    top = cands.orderBy(F.desc("score"), F.asc("pos")).limit(keep)
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("pos"))))
    if skip == "first":
        ranked = ranked.where(F.col("_r") > 1).withColumn("rank", F.col("_r") - 1)
    else:
        ranked = ranked.withColumn("rank", F.col("_r"))
    return ranked.select(F.col("rank").cast("int"), "pos", "score")


def ranks_from_top(top: DataFrame, k: int = DEFAULT_K, skip: str = "first") -> DataFrame:
    """``seed_pos, rank, dst_pos, score`` from each seed's best ``k + 1`` candidates ranked 1..k+1."""
    if skip == "first":
        kept = top.where(F.col("rank") > 1).withColumn("rank", F.col("rank") - 1)
    elif skip == "self":
        w = Window.partitionBy("src").orderBy("rank")
        kept = top.where(F.col("src") != F.col("dst")).withColumn("rank", F.row_number().over(w))
        kept = kept.where(F.col("rank") <= k)
    else:
        raise ValueError(f"unknown skip mode {skip!r}")
    return kept.select(
        F.col("src").alias("seed_pos"), F.col("rank").cast("int"), F.col("dst").alias("dst_pos"), "score"
    )


def attach_items(ranked: DataFrame, items: DataFrame, pos_col: str = "dst_pos") -> DataFrame:
    """Add the recommended item's ``id`` and ``title`` (joined on its position)."""
    return ranked.join(
        items.select(F.col("pos").alias(pos_col), "id", "title"), pos_col, "left"
    )


def first_position_by_title(items: DataFrame) -> DataFrame:
    """``title, pos, id``: the item a title lookup picks, the smallest position carrying the title."""
    return (
        items.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min(F.struct("pos", "id")).alias("m"))
        .select("title", F.col("m.pos").alias("pos"), F.col("m.id").alias("id"))
    )


def seed_for_title(items: DataFrame, title: str):
    """Position of the first item carrying ``title`` exactly, or ``None``."""
    row = items.where(F.col("title") == F.lit(title)).agg(F.min("pos")).first()
    return None if row is None else row[0]


def seed_for_id(items: DataFrame, film_id: int):
    row = items.where(F.col("id") == F.lit(film_id)).agg(F.min("pos")).first()
    return None if row is None else row[0]
