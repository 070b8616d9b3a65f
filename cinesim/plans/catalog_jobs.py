"""Jobs over the raw catalog exports and the item table.

Each job takes a Spark session and the folder holding the exports, and
returns a DataFrame.  Jobs that need the item table run a
:class:`~cinesim.plans.build.CatalogBuild`, which writes its tables below the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.operators import catalog, extract
from cinesim.plans.build import CatalogBuild, unstemmed_items
from cinesim.sources import store
from cinesim.sources.tables import read_credits, read_movies

HEAD_ROWS = 5


def natural_join_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a catalog row and a credits row with equal titles (null equals null)."""
    return catalog.natural_join_rows(read_movies(spark, base_dir), read_credits(spark, base_dir))


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined rows with a value in each of the seven tag columns, repeats kept."""
    return catalog.expand_copies(
        catalog.cleaned_join(read_movies(spark, base_dir), read_credits(spark, base_dir))
    ).select(*catalog.TAG_INPUT_COLUMNS)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the joined seven-column table, before cleaning."""
    return catalog.joined_null_counts(read_movies(spark, base_dir), read_credits(spark, base_dir))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the cleaned joined table that repeat an earlier row."""
    return catalog.joined_duplicates(read_movies(spark, base_dir), read_credits(spark, base_dir))


def row_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``pos, id, movie_id, title`` of every cleaned joined row."""
    return CatalogBuild.from_exports(spark, base_dir).positions.select("pos", "id", "movie_id", "title")


def head_rows(spark: SparkSession, base_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """First ``n`` joined rows in ``(id, movie_id, title, overview, ...)`` order, nulls first."""
    out = catalog.head_rows(read_movies(spark, base_dir), read_credits(spark, base_dir), n)
    return out.select(
        F.col("row_number").cast("int"), "id", "movie_id", "title", "overview", "genres", "keywords", "cast", "crew"
    )


def raw_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls per column and repeated rows of both raw exports."""
    return catalog.table_profile(read_movies(spark, base_dir), "movies").unionByName(
        catalog.table_profile(read_credits(spark, base_dir), "credits")
    )


def unmatched_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films the title join loses, from either side."""
    return catalog.unmatched_rows(read_movies(spark, base_dir), read_credits(spark, base_dir))


def title_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.title_collisions(read_movies(spark, base_dir))


def genre_keyword_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.genre_keyword_names(read_movies(spark, base_dir))


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.name_counts(read_movies(spark, base_dir), "genres", "genre")


def keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.name_counts(read_movies(spark, base_dir), "keywords", "keyword")


def top_billed_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.top_billed_cast(read_credits(spark, base_dir))


def director_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.director_names(read_credits(spark, base_dir))


def overview_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.overview_words(read_movies(spark, base_dir))


def director_count_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.director_count_anomalies(read_credits(spark, base_dir))


def director_film_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.director_film_counts(read_credits(spark, base_dir))


def cast_appearance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.cast_appearance_counts(read_credits(spark, base_dir))


def validate_nested_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable nested cells of both exports, written to a quarantine table."""
    bad = extract.invalid_nested_cells(read_movies(spark, base_dir), read_credits(spark, base_dir))
    return store.write_table(bad, store.new_run_dir(spark, "quarantine_nested_cells"))


def build_item_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item table: ``pos, id, title, tags`` (stemmed tag documents).

    The build also writes its join report (nulls and repeated rows of the
    joined exports) and stops on undecodable nested cells.
    """
    build = CatalogBuild.from_exports(spark, base_dir)
    build.join_report
    return build.items.select("pos", "id", "title", "tags")


def unstemmed_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return unstemmed_items(CatalogBuild.from_exports(spark, base_dir))


def list_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every title a user can pick, once per item, in item order."""
    return CatalogBuild.from_exports(spark, base_dir).positions.select("pos", "title")


def row_at_position(spark: SparkSession, base_dir: str, p: int = 0) -> DataFrame:
    items = CatalogBuild.from_exports(spark, base_dir).items
    return items.where(F.col("pos") == F.lit(p)).select("pos", "id", "title", "tags")


def items_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles carried by two or more items, with the position a title lookup picks."""
    items = CatalogBuild.from_exports(spark, base_dir).positions
    return (
        items.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.min("pos").alias("first_pos"),
            F.count_distinct("id").alias("n_ids"),
        )
        .where(F.col("n_items") >= 2)
        .select("title", F.col("n_items").cast("long"), F.col("first_pos").cast("long"), F.col("n_ids").cast("long"))
    )


# DuckDB SQL stating the results of the jobs above that plain SQL can state exactly; the
# tables are registered as views under their names.

JOINED_ROWS_SQL = """
SELECT m.id, c.movie_id, m.title, m.overview, m.genres, m.keywords, c."cast", c.crew
FROM movies m JOIN credits c ON m.title IS NOT DISTINCT FROM c.title
"""

CLEANED_ROWS_SQL = f"""
SELECT genres, id, keywords, title, overview, "cast", crew FROM ({JOINED_ROWS_SQL}) j
WHERE genres IS NOT NULL AND id IS NOT NULL AND keywords IS NOT NULL AND title IS NOT NULL
  AND overview IS NOT NULL AND "cast" IS NOT NULL AND crew IS NOT NULL
"""

JOINED_NULL_COUNTS_SQL = f"""
WITH j AS ({JOINED_ROWS_SQL})
SELECT 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL) AS nulls FROM j
UNION ALL SELECT 'id', count(*) FILTER (WHERE id IS NULL) FROM j
UNION ALL SELECT 'keywords', count(*) FILTER (WHERE keywords IS NULL) FROM j
UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM j
UNION ALL SELECT 'overview', count(*) FILTER (WHERE overview IS NULL) FROM j
UNION ALL SELECT 'cast', count(*) FILTER (WHERE "cast" IS NULL) FROM j
UNION ALL SELECT 'crew', count(*) FILTER (WHERE crew IS NULL) FROM j
"""

CLEANED_DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEANED_ROWS_SQL})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEANED_ROWS_SQL}))) AS duplicates
"""

CLEANED_POSITIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY j.id, j.movie_id) - 1 AS pos, j.id, j.movie_id, j.title
FROM ({JOINED_ROWS_SQL}) j
WHERE genres IS NOT NULL AND id IS NOT NULL AND keywords IS NOT NULL AND title IS NOT NULL
  AND overview IS NOT NULL AND "cast" IS NOT NULL AND crew IS NOT NULL
"""

ITEM_TITLES_SQL = f"SELECT pos, title FROM ({CLEANED_POSITIONS_SQL})"

TITLES_WITH_SEVERAL_ITEMS_SQL = f"""
SELECT title, count(*) AS n_items, min(pos) AS first_pos, count(DISTINCT id) AS n_ids
FROM ({CLEANED_POSITIONS_SQL}) GROUP BY title HAVING count(*) >= 2
"""

UNMATCHED_ROWS_SQL = """
SELECT DISTINCT 'movies' AS side, m.id AS row_id, m.title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.title IS NOT DISTINCT FROM m.title)
UNION ALL
SELECT DISTINCT 'credits', c.movie_id, c.title FROM credits c
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.title IS NOT DISTINCT FROM c.title)
"""

TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM movies WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) >= 2
"""

GENRE_FILM_COUNTS_SQL = """
SELECT genre, count(DISTINCT id) AS films
FROM (SELECT id, unnest(json_extract_string(genres, '$[*].name')) AS genre FROM movies)
GROUP BY genre
"""

KEYWORD_FILM_COUNTS_SQL = """
SELECT keyword, count(DISTINCT id) AS films
FROM (SELECT id, unnest(json_extract_string(keywords, '$[*].name')) AS keyword FROM movies)
GROUP BY keyword
"""

DIRECTOR_FILM_COUNTS_SQL = """
WITH r AS (
  SELECT movie_id, unnest(from_json(crew, '[{"id": "BIGINT", "name": "VARCHAR", "job": "VARCHAR"}]')) AS e
  FROM credits)
SELECT e.id AS person_id, min(e.name) AS name, count(DISTINCT movie_id) AS films
FROM r WHERE e.job = 'Director' GROUP BY e.id
"""

CAST_APPEARANCE_COUNTS_SQL = """
WITH r AS (
  SELECT movie_id, unnest(from_json("cast", '[{"id": "BIGINT", "name": "VARCHAR"}]')) AS e,
         generate_subscripts(from_json("cast", '[{"id": "BIGINT", "name": "VARCHAR"}]'), 1) AS i
  FROM credits)
SELECT e.id AS person_id, min(e.name) AS name, count(DISTINCT movie_id) AS films,
       count(DISTINCT movie_id) FILTER (WHERE i <= 3) AS top_billed
FROM r GROUP BY e.id
"""

DIRECTOR_COUNT_ANOMALIES_SQL = """
WITH f AS (SELECT DISTINCT movie_id, crew FROM credits WHERE crew IS NOT NULL),
     d AS (SELECT movie_id,
                  len(list_filter(from_json(crew, '[{"job": "VARCHAR"}]'), lambda x: x.job = 'Director')) AS directors
           FROM f)
SELECT movie_id, CAST(directors AS INTEGER) AS directors FROM d WHERE directors = 0 OR directors >= 2
"""
