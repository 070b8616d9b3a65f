"""Joins whose keys are frequent on both sides, and as-of joins, against loops over all pairs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cinesim.operators.catalog import head_rows, natural_join_rows, rows_per_key
from cinesim.operators.partitioning import latest_not_after, split_join
from cinesim.sources.tables import read_credits, read_movies
from tests.conftest import data_dir


def test_a_key_with_a_large_share_of_both_sides_is_split(spark):
    keys = ["hot"] * 60 + [None] * 12 + [f"k{i % 9}" for i in range(40)]
    left, right = [(k, i) for i, k in enumerate(keys)], [(k, i) for i, k in enumerate(keys[::-1][:90])]
    a, b = spark.createDataFrame(left, "title string, x int"), spark.createDataFrame(right, "title string, y int")
    expected = Counter((k, x, y) for k, x in left for j, y in right if k == j)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for rows_per_task in (100, 10**6):
            joined = split_join(a, b, "title", rows_per_key(a, b, "title"), rows_per_task).withColumn("task", F.spark_partition_id()).collect()
            assert Counter((r.title, r.x, r.y) for r in joined) == expected
            if rows_per_task == 100:
                assert len({r.task for r in joined if r.title == "hot"}) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_previews_are_the_first_rows_of_the_whole_join(spark):
    for scale in ("sf0.001", "odd"):
        movies, credits = read_movies(spark, data_dir(scale)), read_credits(spark, data_dir(scale))
        columns = ["id", "movie_id", "title", "overview", "genres", "keywords", "cast", "crew"]
        everything = natural_join_rows(movies, credits).select(*columns).orderBy(*[F.asc_nulls_first(c) for c in columns]).limit(30).collect()
        assert head_rows(movies, credits, 30).orderBy("row_number").select(*columns).collect() == everything
        assert head_rows(movies, credits.limit(0), 5).collect() == []


def test_the_latest_earlier_time_is_found_in_every_range(spark):
    start = datetime(2026, 1, 1)
    times = [start + timedelta(hours=h) for h in (5, 5, 30, 31, 90)]
    rows = [(i, start + timedelta(hours=i % 100, microseconds=i)) for i in range(400)] + [(-1, None), (-2, times[0])]
    table, known = spark.createDataFrame(rows, "i int, at timestamp"), spark.createDataFrame([(t,) for t in [*times, None]], "t timestamp")
    found = {r.i: r.live for r in latest_not_after(table, "at", known, "live").collect()}
    assert found == {i: max((t for t in times if at and t <= at), default=None) for i, at in rows}
    assert {r.live for r in latest_not_after(table, "at", known.limit(0), "live").collect()} == {None}
