"""Declared schemas of the raw exports and readers for them.

Inputs are read with declared schemas, never inferred, so a changed export
fails loudly instead of silently changing types downstream.  Readers return
lazy DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("homepage", T.StringType()),
    ]
)

CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

TITLE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)

STOP_TERMS_SCHEMA = T.StructType([T.StructField("term", T.StringType())])

MOVIE_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("served_from", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
    ]
)

SESSION_ACCOUNTS_SCHEMA = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("account_id", T.LongType())])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "title_requests": TITLE_REQUESTS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
    "movie_versions": MOVIE_VERSIONS_SCHEMA,
    "session_accounts": SESSION_ACCOUNTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet export under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def read_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "credits")


def read_title_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_requests")


def read_stop_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stop_terms")


def read_movie_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_versions")


def read_session_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_accounts")
