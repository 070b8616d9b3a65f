"""Joining and cleaning the two catalog exports.

The catalog (``movies``) and the cast-and-crew export (``credits``) share one
column, ``title``, and are joined on it.  Titles are not unique (remakes), so
the join is many-to-many: neither ``id`` nor ``title`` is unique afterwards,
and every later step keys on the dense position ``pos`` instead.

Both exports contain exact repeated rows.  Repeats are collapsed into one row
with a ``copies`` count before anything is shuffled, so a large group of
identical rows travels as one row; multiplicities are restored at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesim.operators.partitioning import split_join

CATALOG_COLUMNS = ["id", "title", "overview", "genres", "keywords"]
CREDITS_COLUMNS = ["movie_id", "title", "cast", "crew"]
JOINED_COLUMNS = ["id", "movie_id", "title", "overview", "genres", "keywords", "cast", "crew"]
# The seven columns the tag builder reads, in the order the joined table is reported.
TAG_INPUT_COLUMNS = ["genres", "id", "keywords", "title", "overview", "cast", "crew"]


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    shared = [c for c in left.columns if c in set(right.columns)]
    if not shared:
        raise ValueError("the two tables share no column to join on")
    return shared


def collapse_copies(df: DataFrame, cols: Sequence[str], copies: str = "copies") -> DataFrame:
    """One row per distinct value of ``cols`` with the number of rows it stands for.

    The count is a partial aggregation, so repeated rows are merged on the
    map side before the shuffle.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Inverse of :func:`collapse_copies`: repeat each row ``copies`` times."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("_copy", copies)


def natural_join(
    movies: DataFrame,
    credits: DataFrame,
    on: Sequence[str] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Inner join on the shared columns (``title``), keeping every matching pair.

    Keys compare exactly; with ``null_safe`` a null key matches a null key.
    Returns distinct joined rows with ``copies``, the number of joined rows
    each stands for (repeats on both sides multiply).
    """
    left = movies.select(*CATALOG_COLUMNS)
    right = credits.select(*CREDITS_COLUMNS)
    [key] = on or shared_columns(left, right)
    if not null_safe:
        left, right = left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull())
    pairs = split_join(collapse_copies(left, left.columns, "_lc"), collapse_copies(right, right.columns, "_rc"), key, rows_per_key(left, right, key))
    return pairs.select(*JOINED_COLUMNS, (F.col("_lc") * F.col("_rc")).alias("copies"))


def rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key, left_rows, right_rows`` of the keys that both tables have; only the keys are read."""
    l = left.groupBy(key).agg(F.count(F.lit(1)).alias("left_rows"))
    r = right.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("right_rows"))
    return l.join(r, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def natural_join_rows(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Every joined row, repeats included (the multiset the join produces)."""
    return expand_copies(natural_join(movies, credits))


def complete_movies(movies: DataFrame) -> DataFrame:
    """Catalog rows with a value in every column that the tag builder reads."""
    return movies.select(*CATALOG_COLUMNS).dropna()


def complete_credits(credits: DataFrame) -> DataFrame:
    return credits.select("movie_id", "title", "cast", "crew").dropna(subset=["title", "cast", "crew"])


def cleaned_join(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct joined rows with a value in each of the seven tag columns, with ``copies``.

    Dropping rows with a null in any of the seven columns after the join is the
    same as dropping them from each side before it, because every one of those
    columns comes from one side and the key must be non-null to match.  Doing
    it first lets the filter reach the Parquet scans and keeps null titles
    (which would all match each other) out of the join.
    """
    return natural_join(complete_movies(movies), complete_credits(credits), null_safe=False)


def joined_keys(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """``id, movie_id, title, copies`` of :func:`cleaned_join`, without its wide cells.

    Rows of an export that share an id are copies, so keys tell joined rows apart.
    """
    m = collapse_copies(complete_movies(movies), ["id", "title"], "_m")
    c = collapse_copies(complete_credits(credits), ["movie_id", "title"], "_c")
    return m.join(c, "title").select("id", "movie_id", "title", (F.col("_m") * F.col("_c")).alias("copies"))


def drop_null_rows(joined_rows: DataFrame, cols: Sequence[str] = TAG_INPUT_COLUMNS) -> DataFrame:
    """Keep rows with a value in every column of ``cols`` (projected to them)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return joined_rows.select(*cols).where(cond)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of nulls per column, one output row per column, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(cols), "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long").alias("nulls")
    )


def joined_null_counts(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """``column_name, nulls`` of the seven tag columns over the title join, without forming it.

    Each side is summarised per title (rows, and nulls per column); a joined
    row pairs one row of each side with the same title (null matching null),
    so a column's nulls are the sum over titles of its side's nulls times the
    other side's rows.  Only short keys are shuffled.
    """
    m = movies.groupBy("title").agg(
        F.count(F.lit(1)).alias("m_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in ("id", "overview", "genres", "keywords")],
    )
    c = credits.groupBy("title").agg(
        F.count(F.lit(1)).alias("c_rows"),
        *[F.count_if(F.col(x).isNull()).alias(f"c_{x}") for x in ("cast", "crew")],
    )
    j = m.alias("m").join(c.alias("c"), F.col("m.title").eqNullSafe(F.col("c.title")))
    per_column = {
        "genres": F.col("m_genres") * F.col("c_rows"),
        "id": F.col("m_id") * F.col("c_rows"),
        "keywords": F.col("m_keywords") * F.col("c_rows"),
        "title": F.when(F.col("m.title").isNull(), F.col("m_rows") * F.col("c_rows")).otherwise(0),
        "overview": F.col("m_overview") * F.col("c_rows"),
        "cast": F.col("c_cast") * F.col("m_rows"),
        "crew": F.col("c_crew") * F.col("m_rows"),
    }
    wide = j.agg(*[F.coalesce(F.sum(per_column[k]), F.lit(0)).cast("long").alias(k) for k in TAG_INPUT_COLUMNS])
    return wide.unpivot([], TAG_INPUT_COLUMNS, "column_name", "nulls")


def joined_duplicates(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """``duplicates``: rows of the cleaned join that repeat an earlier one in all seven tag columns, without forming it.

    Each joined row pairs a catalog row with a credits row of the same title.  So a title has as many
    joined rows as the product of its rows on both sides, and as many different ones as the
    product of its different rows.  Cells are compared by their checksums.
    """

    def summed(rows: DataFrame, cells: list[str], side: str) -> DataFrame:
        kinds = rows.groupBy("title", F.xxhash64(*cells).alias("_a"), F.hash(*cells).alias("_b")).agg(F.count(F.lit(1)).alias("n"))
        return kinds.groupBy("title").agg(F.sum("n").alias(f"{side}_rows"), F.count(F.lit(1)).alias(f"{side}_kinds"))

    m = summed(complete_movies(movies), ["id", "overview", "genres", "keywords"], "m")
    c = summed(complete_credits(credits), ["cast", "crew"], "c")
    repeated = F.sum(F.col("m_rows") * F.col("c_rows") - F.col("m_kinds") * F.col("c_kinds"))
    return m.join(c, "title").agg(F.coalesce(repeated, F.lit(0)).cast("long").alias("duplicates"))


def duplicate_count(df: DataFrame, cols: Sequence[str], copies: str | None = None) -> DataFrame:
    """Rows that repeat an earlier row (three equal rows count two); removes nothing.

    Rows compare on all of ``cols``, nulls equal.  Distinct rows are counted on
    a ``struct`` so that rows holding a null are not skipped.
    """
    n = F.sum(F.col(copies)) if copies else F.count(F.lit(1))
    return df.agg((n - F.count_distinct(F.struct(*cols))).cast("long").alias("duplicates"))


def head_rows(movies: DataFrame, credits: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of the natural join by ``id, movie_id`` and the other columns, nulls first, numbered from 1.

    The first rows belong to the first ``n`` films whose title has credits, and to the first
    ``n`` pairs of film and credits among these.  Both are found from the keys, each as a distributed
    top-n; only the wide cells of these few rows are read and joined.
    """
    title = F.col("title").eqNullSafe(F.col("_title"))
    order = [F.asc_nulls_first(c) for c in JOINED_COLUMNS]
    matched = movies.select("id", "title").join(credits.select(F.col("title").alias("_title")), title, "left_semi")
    films = matched.select("id").distinct().orderBy(order[0]).limit(n).select(F.col("id").alias("_id"))
    keys = movies.select("id", "title").join(F.broadcast(films), F.col("id").eqNullSafe(F.col("_id")), "left_semi").distinct()
    credit_keys = credits.select("movie_id", F.col("title").alias("_title")).distinct()
    first = credit_keys.join(keys, title).select("id", "movie_id", "title").orderBy(*order[:3]).limit(n)
    first = first.select(F.col("id").alias("_id"), F.col("movie_id").alias("_movie_id"), F.col("title").alias("_title"))
    own = movies.join(F.broadcast(first), F.col("id").eqNullSafe(F.col("_id")) & title, "left_semi")
    theirs = credits.join(F.broadcast(first), F.col("movie_id").eqNullSafe(F.col("_movie_id")) & title, "left_semi")
    top = natural_join_rows(own, theirs).orderBy(*order).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))


def table_profile(df: DataFrame, source: str) -> DataFrame:
    """Rows, nulls per column and repeated rows of one raw table, in one pass plus one distinct count."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.struct(*cols)).alias("_distinct")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls")) for i, c in enumerate(cols)])
        ).alias("c"),
    )
    return stacked.select(
        F.lit(source).alias("source"),
        F.col("c.column_name").alias("column_name"),
        F.col("rows").cast("long"),
        F.col("c.nulls").cast("long").alias("nulls"),
        F.col("repeated_rows").cast("long"),
    )


def unmatched_rows(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Rows of each export whose title has no partner in the other (null matches null)."""
    m = movies.select("id", "title").distinct()
    c = credits.select("movie_id", "title").distinct()
    m_titles = movies.select("title").distinct()
    c_titles = credits.select("title").distinct()
    lost_m = m.join(c_titles, m["title"].eqNullSafe(c_titles["title"]), "left_anti")
    lost_c = c.join(m_titles, c["title"].eqNullSafe(m_titles["title"]), "left_anti")
    return lost_m.select(F.lit("movies").alias("side"), F.col("id").alias("row_id"), "title").unionByName(
        lost_c.select(F.lit("credits").alias("side"), F.col("movie_id").alias("row_id"), "title")
    )


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct ids, with the ids ascending.

    Distinct (title, id) pairs are formed first, so a title's group holds one
    row per film; the id list of a title is its output.
    """
    pairs = movies.where(F.col("title").isNotNull()).select("title", "id").distinct()
    return (
        pairs.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
        .select("title", F.col("n_ids").cast("long"), "ids")
    )
