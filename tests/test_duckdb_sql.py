"""Jobs against SQL stating the same results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from cinesim.plans import catalog_jobs, request_jobs
from tests.conftest import data_dir

CASES = [
    ("natural_join_titles", catalog_jobs.natural_join_titles, catalog_jobs.JOINED_ROWS_SQL),
    ("drop_null_rows", catalog_jobs.drop_null_rows, catalog_jobs.CLEANED_ROWS_SQL),
    ("null_counts", catalog_jobs.null_counts, catalog_jobs.JOINED_NULL_COUNTS_SQL),
    ("duplicate_count", catalog_jobs.duplicate_count, catalog_jobs.CLEANED_DUPLICATE_COUNT_SQL),
    ("row_positions", catalog_jobs.row_positions, catalog_jobs.CLEANED_POSITIONS_SQL),
    ("list_titles", catalog_jobs.list_titles, catalog_jobs.ITEM_TITLES_SQL),
    ("items_per_title", catalog_jobs.items_per_title, catalog_jobs.TITLES_WITH_SEVERAL_ITEMS_SQL),
    ("unmatched_catalog_rows", catalog_jobs.unmatched_catalog_rows, catalog_jobs.UNMATCHED_ROWS_SQL),
    ("title_collisions", catalog_jobs.title_collisions, catalog_jobs.TITLE_COLLISIONS_SQL),
    ("genre_counts", catalog_jobs.genre_counts, catalog_jobs.GENRE_FILM_COUNTS_SQL),
    ("keyword_counts", catalog_jobs.keyword_counts, catalog_jobs.KEYWORD_FILM_COUNTS_SQL),
    ("director_film_counts", catalog_jobs.director_film_counts, catalog_jobs.DIRECTOR_FILM_COUNTS_SQL),
    ("cast_appearance_counts", catalog_jobs.cast_appearance_counts, catalog_jobs.CAST_APPEARANCE_COUNTS_SQL),
    ("director_count_anomalies", catalog_jobs.director_count_anomalies, catalog_jobs.DIRECTOR_COUNT_ANOMALIES_SQL),
    ("request_counts_by_title", request_jobs.request_counts_by_title, request_jobs.TITLE_REQUEST_COUNTS_SQL),
    ("lookup_titles", request_jobs.lookup_titles, request_jobs.REQUESTED_TITLE_SEEDS_SQL),
]


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base: str, sql: str):
    con = duckdb.connect()
    for t in ("movies", "credits", "title_requests", "stop_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    cols, want = _duck(base, sql)
    got = job(spark, base).select(*cols).collect()
    assert sorted(map(lambda r: tuple(_norm(v) for v in r), got), key=repr) == sorted(
        map(lambda r: tuple(_norm(v) for v in r), want), key=repr
    )
