"""Per-film extraction and counting over the nested metadata cells.

Each function reads one export and decodes only the columns it needs; the
decoding is the built-in ``from_json``, so the work stays in the JVM.  Exports
contain exact repeated rows; every count here is over distinct films, so
repeats are removed on the (film, value) pairs, which is a partial
aggregation, before anything is grouped by a possibly hot value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesim.functions import nested, text

PERSON_RECORDS = "array<struct<id:bigint,name:string,job:string>>"


def _people(cell):
    return F.from_json(cell, PERSON_RECORDS, {"mode": "FAILFAST", "allowSingleQuotes": "false"})


def genre_keyword_names(movies: DataFrame) -> DataFrame:
    """``id, genre_names, keyword_names``; a null cell gives a null list, ``[]`` an empty one."""
    films = movies.select("id", "genres", "keywords").distinct()
    return films.select(
        "id",
        nested.record_names(nested.decode_records(F.col("genres"))).alias("genre_names"),
        nested.record_names(nested.decode_records(F.col("keywords"))).alias("keyword_names"),
    )


def name_counts(movies: DataFrame, column: str, out_name: str) -> DataFrame:
    """Distinct films per name found in a genres/keywords column."""
    pairs = movies.select(
        "id", F.explode(nested.record_names(nested.decode_records(F.col(column)))).alias(out_name)
    ).distinct()
    return pairs.groupBy(out_name).agg(F.count(F.lit(1)).cast("long").alias("films"))


def top_billed_cast(credits: DataFrame, n: int = 3) -> DataFrame:
    films = credits.select("movie_id", "cast").distinct()
    return films.select("movie_id", nested.first_names(nested.decode_records(F.col("cast")), n).alias("cast_names"))


def director_names(credits: DataFrame, job: str = "Director") -> DataFrame:
    films = credits.select("movie_id", "crew").distinct()
    return films.select(
        "movie_id", nested.names_with_job(nested.decode_records(F.col("crew")), job).alias("director_names")
    )


def overview_words(movies: DataFrame) -> DataFrame:
    films = movies.select("id", "overview").distinct()
    return films.select("id", text.split_words(F.col("overview")).alias("words"))


def director_count_anomalies(credits: DataFrame, job: str = "Director") -> DataFrame:
    films = credits.where(F.col("crew").isNotNull()).select("movie_id", "crew").distinct()
    n = F.size(F.filter(nested.decode_records(F.col("crew")), lambda r: r["job"] == F.lit(job)))
    return (
        films.select("movie_id", n.cast("int").alias("directors"))
        .where((F.col("directors") == 0) | (F.col("directors") >= 2))
    )


def director_film_counts(credits: DataFrame, job: str = "Director") -> DataFrame:
    """Distinct films per person with a record of ``job`` exactly."""
    records = credits.select("movie_id", F.explode(_people(F.col("crew"))).alias("r")).where(
        F.col("r.job") == F.lit(job)
    )
    pairs = records.select(F.col("r.id").alias("person_id"), F.col("r.name").alias("name"), "movie_id").distinct()
    return pairs.groupBy("person_id").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).cast("long").alias("films")
    )


def cast_appearance_counts(credits: DataFrame, top: int = 3) -> DataFrame:
    """Films per cast member, and films where they are among the first ``top`` billed."""
    records = credits.select("movie_id", F.posexplode(_people(F.col("cast"))).alias("i", "r"))
    pairs = records.groupBy(F.col("r.id").alias("person_id"), "movie_id").agg(
        F.min("r.name").alias("name"), F.max((F.col("i") < top).cast("int")).alias("top")
    )
    return pairs.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).cast("long").alias("films"),
        F.sum("top").cast("long").alias("top_billed"),
    )


def invalid_nested_cells(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """``source, row_id, column_name`` of every non-null nested cell that cannot be decoded."""
    parts = []
    for source, df, key, cols in (
        ("movies", movies, "id", {"genres": False, "keywords": False}),
        ("credits", credits, "movie_id", {"cast": False, "crew": True}),
    ):
        for c, need_job in cols.items():
            parts.append(
                df.where(nested.invalid_cell(F.col(c), need_job)).select(
                    F.lit(source).alias("source"), F.col(key).alias("row_id"), F.lit(c).alias("column_name")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
