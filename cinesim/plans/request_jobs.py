"""Jobs over the lookup log: cleaning, resolution, reports and answering every lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.operators import ranking, requests, sessions, spelling
from cinesim.operators.partitioning import salted_join
from cinesim.plans.build import CatalogBuild
from cinesim.sources import store
from cinesim.sources.tables import read_title_requests

ANSWER_COLUMNS = ["request_id", "rank", "pos", "id", "title", "score"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.dedupe(read_title_requests(spark, base_dir))


def dedupe_title_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, base_dir).select(*requests.REQUEST_COLUMNS)


def lookup_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct requested title with the item a lookup would use as seed (nulls when none)."""
    titles = read_title_requests(spark, base_dir).where(F.col("title").isNotNull()).select("title").distinct()
    lookup = ranking.first_position_by_title(CatalogBuild.from_exports(spark, base_dir).positions)
    return titles.join(lookup, "title", "left").select("title", "pos", "id")


def unresolved_title_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups with a null or unknown title, written to a quarantine table."""
    items = CatalogBuild.from_exports(spark, base_dir).positions
    bad = requests.unresolved(_log(spark, base_dir), items)
    return store.write_table(bad, store.new_run_dir(spark, "quarantine_requests"))


def request_counts_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    items = CatalogBuild.from_exports(spark, base_dir).positions
    return requests.counts_by_title(_log(spark, base_dir), items)


def hourly_top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.hourly_top_titles(_log(spark, base_dir))


def session_request_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.session_bursts(_log(spark, base_dir)).select(
        "session_id", "burst_start", "burst_end", "requests", "titles"
    )


def late_request_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.late_requests(_log(spark, base_dir))


def approx_distinct_requested_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.approx_distinct_titles(read_title_requests(spark, base_dir))


def approx_heavy_hitter_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.heavy_hitters(read_title_requests(spark, base_dir))


def client_resolution_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client type: distinct lookups, exact resolutions, null titles and case/space near misses."""
    items = CatalogBuild.from_exports(spark, base_dir).positions
    return requests.resolution_by_client(_log(spark, base_dir), items)


def answers_by_title(build: CatalogBuild) -> DataFrame:
    """``title, rank, pos, id, shown_title, score``: the rows the page shows for each item title.

    A title's seed is its first item; its rows are that seed's five
    recommendations ranked on half-precision scores (the serving ranking),
    taken from the written half-precision neighbour table.
    """
    lookup = ranking.first_position_by_title(build.items).select("title", F.col("pos").alias("seed_pos"))
    shown = build.neighbours("first", half=True)
    shown = shown.select("seed_pos", "rank", "dst_pos", "id", F.col("title").alias("shown_title"), "score")
    return lookup.join(shown, "seed_pos").select(
        "title", "rank", F.col("dst_pos").alias("pos"), "id", "shown_title", "score"
    )


def answer_requests(build: CatalogBuild, log: DataFrame) -> DataFrame:
    """Answer every distinct lookup; unresolved ones go to a quarantine table first.

    The join of lookups to answers is on the requested title, where one title
    may carry a large share of the log, so hot titles are salted over many
    tasks by request id.
    """
    store.write_table(requests.unresolved(log, build.items), build.path("quarantine_requests"))
    return store.write_table(shown_answers(build, log.select("request_id", "title")).select(*ANSWER_COLUMNS), build.path("answers"))


def shown_answers(build: CatalogBuild, log: DataFrame) -> DataFrame:
    """The rows that answer each lookup of ``log``, with its other columns; ``title`` is the one shown."""
    answers = store.write_table(answers_by_title(build), build.path("answers_by_title"))
    joined = salted_join(log.where(F.col("title").isNotNull()), answers, ["title"], "inner", spread_by=["request_id"])
    return joined.drop("title").withColumnRenamed("shown_title", "title").withColumn("rank", F.col("rank").cast("int"))


def answer_title_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five recommendations for every distinct logged lookup, keyed by ``request_id``."""
    build = CatalogBuild.from_exports(spark, base_dir)
    return answer_requests(build, _log(spark, base_dir)).select(*ANSWER_COLUMNS)


def recommendation_follow_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rank, how many recommendations were shown and how many of them the same session looked up later."""
    build, log = CatalogBuild.from_exports(spark, base_dir), _log(spark, base_dir)
    shown = shown_answers(build, log.select("request_id", "session_id", "requested_at", "title"))
    shown = store.write_table(shown.select("request_id", "session_id", "requested_at", "rank", "title"), build.path("shown"))
    return requests.follow_through(shown, log)


def titles_looked_up_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each title, the five titles most often looked up in the same sessions."""
    build = CatalogBuild.from_exports(spark, base_dir)
    visits = sessions.session_titles(read_title_requests(spark, base_dir), build.positions)
    return sessions.looked_up_together(visits, build.path("sessions"))


def suggest_titles(spark: SparkSession, base_dir: str, max_edits: int = spelling.MAX_EDITS) -> DataFrame:
    """For every lookup title that no item carries, the item titles nearest in spelling."""
    build = CatalogBuild.from_exports(spark, base_dir)
    return spelling.nearest_titles(read_title_requests(spark, base_dir), build.positions, build.path("spelling"), max_edits)


def recommended_item_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each item was shown across all answered lookups, and how often at rank 1."""
    answers = answer_title_requests(spark, base_dir)
    return answers.groupBy("pos").agg(
        F.min("id").alias("id"),
        F.min("title").alias("title"),
        F.count(F.lit(1)).cast("long").alias("impressions"),
        F.count_if(F.col("rank") == 1).cast("long").alias("requests_at_rank1"),
    )


# DuckDB SQL stating the results of the request-log jobs that plain SQL can state exactly.

_ITEM_TITLES = """
SELECT DISTINCT m.title FROM movies m JOIN credits c ON m.title = c.title
WHERE m.genres IS NOT NULL AND m.id IS NOT NULL AND m.keywords IS NOT NULL AND m.overview IS NOT NULL
  AND c."cast" IS NOT NULL AND c.crew IS NOT NULL
"""

TITLE_REQUEST_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, session_id, title FROM title_requests)
SELECT r.title, count(*) AS requests, count(DISTINCT r.session_id) AS sessions,
       bool_or(i.title IS NOT NULL) AS resolved
FROM r LEFT JOIN ({_ITEM_TITLES}) i ON i.title = r.title
WHERE r.title IS NOT NULL GROUP BY r.title
"""

REQUESTED_TITLE_SEEDS_SQL = """
WITH items AS (
  SELECT row_number() OVER (ORDER BY m.id, c.movie_id) - 1 AS pos, m.id, m.title
  FROM movies m JOIN credits c ON m.title = c.title
  WHERE m.genres IS NOT NULL AND m.id IS NOT NULL AND m.keywords IS NOT NULL AND m.overview IS NOT NULL
    AND c."cast" IS NOT NULL AND c.crew IS NOT NULL),
first AS (SELECT title, min(pos) AS pos FROM items GROUP BY title)
SELECT t.title, f.pos, i.id
FROM (SELECT DISTINCT title FROM title_requests WHERE title IS NOT NULL) t
LEFT JOIN first f ON f.title = t.title LEFT JOIN items i ON i.pos = f.pos
"""
