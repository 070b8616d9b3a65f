from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinesim.plans import request_jobs
from cinesim.plans.build import CatalogBuild
from cinesim.sources.tables import read_title_requests
from tests.conftest import data_dir


def written(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder.removeprefix("file:")) for f in files}


TABLES = ["stop_terms", "documents", "items", "term_counts", "vocabulary", "postings", "similarity", "half_similarity"]


@pytest.fixture(scope="module")
def whole(spark):
    build = CatalogBuild.from_exports(spark, data_dir("sf0.001"), vocabulary_size=300, k=4)
    return build, {name: sorted(map(tuple, getattr(build, name).collect()), key=str) for name in TABLES}, sorted(map(tuple, build.neighbours().collect()))


@pytest.mark.parametrize("last", TABLES)
def test_a_build_stopped_after_any_table_goes_on_as_it_began(spark, whole, last):
    _, tables, neighbours = whole
    stopped = CatalogBuild.from_exports(spark, data_dir("sf0.001"), vocabulary_size=300, k=4)
    for name in TABLES[: TABLES.index(last) + 1]:
        getattr(stopped, name)
    opened = CatalogBuild.open(spark, stopped.run_dir, stopped.movies, stopped.credits)
    assert sorted(map(tuple, opened.neighbours().collect())) == neighbours
    assert {name: sorted(map(tuple, getattr(opened, name).collect()), key=str) for name in TABLES} == tables


def test_other_parameters_than_those_built_with_are_refused(spark, whole):
    build = whole[0]
    with pytest.raises(ValueError, match="was built with"):
        CatalogBuild.open(spark, build.run_dir, k=3).neighbours()
    with pytest.raises(ValueError, match="no stored build"):
        CatalogBuild.open(spark, f"{build.run_dir}/nowhere")


def test_titles_are_numbered_without_tags(spark):
    for scale in ("sf0.001", "odd"):
        build = CatalogBuild.from_exports(spark, data_dir(scale))
        before = sorted(map(tuple, build.positions.collect()))
        assert "Python" not in build.positions._jdf.queryExecution().toString() and "items" not in build.__dict__
        assert before == sorted(map(tuple, build.items.select("pos", "id", "movie_id", "title").collect()))


def test_clients_with_only_null_titles_have_no_distinct_title(spark):
    from cinesim.operators.requests import approx_distinct_titles

    log = read_title_requests(spark, data_dir("sf0.001"))
    silent = log.limit(3).withColumns({"client": F.lit("kiosk"), "title": F.lit(None).cast("string")})
    found = {r.client: r.distinct_titles for r in approx_distinct_titles(log.unionByName(silent)).collect()}
    assert found.pop("kiosk") == 0
    assert found == {r.client: r.distinct_titles for r in request_jobs.approx_distinct_requested_titles(spark, data_dir("sf0.001")).collect()}
