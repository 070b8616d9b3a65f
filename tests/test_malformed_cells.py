"""Nested cells that are almost arrays of records, through the whole jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinesim.plans import catalog_jobs
from cinesim.plans.build import InvalidNestedCells
from cinesim.sources.tables import read_credits, read_movies
from tests.conftest import data_dir


@pytest.mark.parametrize("cell", ['[{"name":"A"}],"x":1', '[],"records":[{"name":"Z"}]'])
def test_a_cell_with_more_than_an_array_is_reported_and_stops_the_build(spark, tmp_path, cell):
    # The cell is corrupted on purpose for this test.
    movies = read_movies(spark, data_dir("sf0.001"))
    broken = movies.join(read_credits(spark, data_dir("sf0.001")), "title").where("overview is not null").agg(F.min("id")).first()[0]
    movies.withColumn("genres", F.when(F.col("id") == broken, F.lit(cell)).otherwise(F.col("genres"))).write.parquet(f"{tmp_path}/movies.parquet")
    read_credits(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/credits.parquet")
    spark.createDataFrame([("the",)], "term string").write.parquet(f"{tmp_path}/stop_terms.parquet")
    assert [tuple(r) for r in catalog_jobs.validate_nested_cells(spark, str(tmp_path)).collect()] == [("movies", broken, "genres")]
    with pytest.raises(InvalidNestedCells):
        catalog_jobs.build_item_tags(spark, str(tmp_path))
