"""Titles that visitors look up in the same sessions.

Two titles are as close as the cosine of their session sets.  Most sessions are short,
and their pairs of titles are simply counted.  A session of a crawler may hold every
title, though, and would give a pair for every two of them.  So long sessions are
handled by *patterns*: titles found in exactly the same long sessions have one pattern,
and what two titles share there depends on their patterns alone.  Only the few titles of
a pattern with the fewest sessions can be among the nearest of any other title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesim.operators.partitioning import salted_join
from cinesim.sources.store import write_table

#: Sessions with more titles than this are compared by patterns; results don't depend on it.
LONG_SESSION = 100


def session_titles(requests: DataFrame, item_titles: DataFrame) -> DataFrame:
    """``session_id, title``: the distinct titles of each session that some item carries."""
    asked = requests.where(F.col("title").isNotNull()).select("session_id", "title").distinct()
    return salted_join(asked, item_titles.select("title").distinct(), ["title"], spread_by=["session_id"])


def _first(rows: DataFrame, by: str, order: list, n: int, place: str = "_place") -> DataFrame:
    return rows.withColumn(place, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(place) <= n)


def looked_up_together(visits: DataFrame, work_dir: str, k: int = 5, long_session: int = LONG_SESSION) -> DataFrame:
    """``title, rank, other_title, sessions, score``: the ``k`` titles nearest to each by common sessions.

    ``visits`` has distinct rows of ``session_id, title``.  Equal scores are ordered by title;
    titles that share no session with another have no rows.
    """
    visits = write_table(visits, f"{work_dir}/visits")
    sizes = visits.groupBy("session_id").agg((F.count(F.lit(1)) > long_session).alias("long"))
    told = visits.join(sizes, "session_id")
    short, long = told.where("not long").drop("long"), write_table(told.where("long").drop("long"), f"{work_dir}/long")

    # Two independent 64-bit hashes stand for the set of long sessions of a title.
    hashes = [F.bit_xor(F.xxhash64("session_id", F.lit(seed))) for seed in (1, 2)]
    patterns = long.groupBy("title").agg(F.concat_ws(" ", *[h.cast("string") for h in hashes]).alias("pattern"))
    counts = visits.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    titles = write_table(counts.join(patterns, "title", "left"), f"{work_dir}/titles")

    in_patterns = titles.where("pattern is not null")
    one_each = in_patterns.groupBy("pattern").agg(F.min("title").alias("title"))
    where = long.join(one_each, "title").select("session_id", "pattern")
    common = where.join(where.withColumnRenamed("pattern", "other_pattern"), "session_id")
    common = write_table(common.groupBy("pattern", "other_pattern").agg(F.count(F.lit(1)).alias("common")), f"{work_dir}/common")
    # One more than k, as a title may be the first of its own pattern.
    rarest = _first(in_patterns, "pattern", ["n", "title"], k + 1).select(F.col("pattern").alias("other_pattern"), F.col("title").alias("other_title"), "n")
    nearness = F.desc(F.col("common") * F.col("common") / F.col("n"))
    nearest = _first(common.join(rarest, "other_pattern"), "pattern", [nearness, "other_title"], k + 1).select("pattern", "other_title")
    by_pattern = in_patterns.select("title", "pattern").join(nearest, "pattern").where("title != other_title")

    a, b = short.select("session_id", "title"), short.select("session_id", F.col("title").alias("other_title"))
    counted = a.join(b, "session_id").where("title < other_title").groupBy("title", "other_title").agg(F.count(F.lit(1)).alias("short"))
    mirrored = counted.select(F.explode(F.array(F.struct("title", "other_title", "short"), F.struct(F.col("other_title").alias("title"), F.col("title").alias("other_title"), "short"))).alias("p"))
    pairs = mirrored.select("p.*").unionByName(by_pattern.select("title", "other_title", F.lit(0).cast("long").alias("short")))
    pairs = pairs.groupBy("title", "other_title").agg(F.sum("short").alias("short"))

    others = titles.select(F.col("title").alias("other_title"), F.col("n").alias("other_n"), F.col("pattern").alias("other_pattern"))
    known = pairs.join(titles, "title").join(others, "other_title").join(common, ["pattern", "other_pattern"], "left")
    scored = known.withColumn("sessions", F.col("short") + F.coalesce("common", F.lit(0)))
    # For one title, the order by squared score is that by this ratio, and equal ratios are equal exactly.
    ratio = F.desc(F.col("sessions") * F.col("sessions") / F.col("other_n"))
    score = F.col("sessions") / F.sqrt(F.col("n").cast("double") * F.col("other_n"))
    return _first(scored, "title", [ratio, "other_title"], k, "rank").select("title", "rank", "other_title", "sessions", score.alias("score"))
