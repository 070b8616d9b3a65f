"""Range buckets, dense positions and skew-safe joins.

These helpers replace the patterns that do not scale in Spark:

* a window with no ``partitionBy`` (every row in one task), used for global
  numbering and running values, becomes *range buckets*: boundaries sampled
  once and frozen as literals, a window per bucket, and small per-bucket
  offsets carried across buckets;
* a shuffle join on a key that may hold a large share of one side becomes a
  *salted join*: hot keys are detected with a pre-aggregated count, their rows
  are spread over several salt values, and the matching rows of the other side
  are replicated to every salt value.

What is collected to the Spark driver or broadcast here has a bounded size: a
row per bucket, or ``MOST_HOT_KEYS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task of a join should get at most, and how many keys may exceed that.
ROWS_PER_TASK = 1_000_000
MOST_HOT_KEYS = 100_000


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _less_than(cols: Sequence[str], values: Sequence) -> Column:
    """Lexicographic ``(cols) < (values)`` for non-null keys."""
    c0, v0 = F.col(cols[0]), F.lit(values[0])
    if len(cols) == 1:
        return c0 < v0
    return (c0 < v0) | ((c0 == v0) & _less_than(cols[1:], values[1:]))


def sample_boundaries(df: DataFrame, cols: Sequence[str], n_buckets: int, seed: int = 17) -> list[tuple]:
    """``n_buckets - 1`` sorted boundary keys taken from a bounded sample of ``df``.

    Every key is drawn with the same chance, about 64 per bucket whatever the table size.  Keys
    must be non-null.  Equal boundaries are merged, so fewer buckets may result.
    """
    total = df.count()
    if total == 0 or n_buckets <= 1:
        return []
    want = 64 * n_buckets
    fraction = min(1.0, want / total)
    rows = df.select(*cols).sample(False, fraction, seed).collect()
    keys = sorted(tuple(r) for r in rows)
    if not keys:
        return []
    bounds = []
    for i in range(1, n_buckets):
        k = keys[(i * len(keys)) // n_buckets]
        if not bounds or k > bounds[-1]:
            bounds.append(k)
    return bounds


def bucket_of(cols: Sequence[str], bounds: Sequence[tuple]) -> Column:
    """Index of the range bucket holding each row: the number of boundaries <= its key.

    Built as a balanced tree of comparisons, so it costs O(log buckets) per row
    and stays inside generated code.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_less_than(cols, bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds)).cast("int")


def _literal_lookup(index: Column, values: dict[int, object], dtype: str) -> Column:
    if not values:
        return F.lit(None).cast(dtype)
    pairs = []
    for k, v in sorted(values.items()):
        pairs += [F.lit(k), F.lit(v).cast(dtype)]
    return F.element_at(F.create_map(*pairs), index)


def dense_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    copies_col: str | None = None,
    pos_col: str = "pos",
    n_buckets: int | None = None,
) -> DataFrame:
    """Number rows ``0 .. N-1`` in ascending order of ``order_cols``.

    Rows must be distinct in ``order_cols`` (non-null).  When ``copies_col`` is
    given, a row stands for that many identical rows and each copy gets its
    own position, so a large group of copies is one row until the final
    ``explode``.  No step puts the whole table in one task: rows are split into
    range buckets, counted per bucket, and numbered by a window per bucket.
    ``df`` is read several times, so pass a written or cached table.
    """
    n_buckets = n_buckets or default_buckets(df)
    copies = F.col(copies_col).cast("long") if copies_col else F.lit(1).cast("long")
    bounds = sample_boundaries(df, order_cols, n_buckets)
    with_bucket = df.withColumn("_bucket", bucket_of(order_cols, bounds))
    sizes = {r["_bucket"]: r["n"] for r in with_bucket.groupBy("_bucket").agg(F.sum(copies).alias("n")).collect()}
    offsets, running = {}, 0
    for b in sorted(sizes):
        offsets[b] = running
        running += sizes[b]
    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = with_bucket.withColumn(
        "_end", _literal_lookup(F.col("_bucket"), offsets, "long") + F.sum(copies).over(w)
    ).withColumn("_start", F.col("_end") - copies)
    if copies_col:
        numbered = numbered.withColumn(pos_col, F.explode(F.sequence(F.col("_start"), F.col("_end") - 1)))
    else:
        numbered = numbered.withColumn(pos_col, F.col("_start"))
    return numbered.drop("_bucket", "_end", "_start")


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than one task should get, and ``_salts``, over how many tasks to spread them.

    There are at most ``MOST_HOT_KEYS``, whatever the size of ``df``: in very large
    tables a task gets more rows.  The count is a partial (map-side) aggregation.
    """
    most = F.greatest(F.lit(rows_per_task), F.lit(df.count() // MOST_HOT_KEYS))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    return sizes.select(*keys, F.ceil(F.col("_rows") / most).cast("int").alias("_salts"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` with hot keys of ``big`` spread over as many tasks as their rows need.

    Rows of ``big`` with a hot key get a salt from a hash of ``spread_by``
    (columns that tell its rows apart); the ``small`` rows of hot keys are
    replicated once per salt.  Cold keys join as usual with salt 0.  ``how``
    may be ``inner`` or ``left`` (``big`` on the left).
    """
    hot = F.broadcast(hot_keys(big, keys, rows_per_task))
    salts = F.coalesce("_salts", F.lit(1))
    spread = [F.col(c) for c in (spread_by or big.columns)]
    b = big.join(hot, list(keys), "left").withColumn("_salt", F.pmod(F.xxhash64(*spread), salts).cast("int"))
    s = small.join(hot, list(keys), "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return b.drop("_salts").join(s.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def split_join(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """All pairs of rows with equal ``key``, null equal to null, where one key may hold a large share of both sides.

    ``sizes`` has ``key, left_rows, right_rows``.  A key with more pairs than one task should make is
    split on both sides: its pairs form a grid, and each task joins one part of the left
    rows to one part of the right ones.  ``key`` comes from the left side; other columns
    must have different names.
    """
    pairs = F.col("left_rows") * F.col("right_rows")
    many = sizes.where(pairs > rows_per_task).agg(F.sum(pairs.cast("double"))).first()[0]
    renamed = right.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    if many is None:
        return left.join(renamed, same).drop("_key")
    # At most MOST_HOT_KEYS, as in hot_keys.
    cells = F.ceil(pairs / F.lit(max(rows_per_task, many / MOST_HOT_KEYS)))
    across = F.least(cells, F.ceil(F.sqrt(cells * F.col("left_rows") / F.col("right_rows"))))
    hot = sizes.where(cells > 1).select(F.col(key).alias("_hot"), across.cast("int").alias("_across"), F.ceil(cells / across).cast("int").alias("_down"))

    def dealt(rows: DataFrame, column: str, own: str, other: str) -> DataFrame:
        parts, copies = F.coalesce(F.col(own), F.lit(1)), F.coalesce(F.col(other), F.lit(1))
        part = F.pmod(F.xxhash64(*rows.columns), parts).cast("int").alias(f"{own}_part")
        told = rows.join(F.broadcast(hot), F.col(column).eqNullSafe(F.col("_hot")), "left")
        return told.select(*rows.columns, part, F.explode(F.sequence(F.lit(0), copies - 1)).alias(f"{other}_part"))

    l = dealt(left, key, "_across", "_down")
    r = dealt(renamed, "_key", "_down", "_across").withColumnsRenamed({"_across_part": "_a", "_down_part": "_d"})
    grid = (F.col("_across_part") == F.col("_a")) & (F.col("_down_part") == F.col("_d"))
    return l.join(r, same & grid).drop("_key", "_across_part", "_down_part", "_a", "_d")


def latest_not_after(rows: DataFrame, column: str, times: DataFrame, name: str) -> DataFrame:
    """``rows`` with the latest of ``times`` that is not after the timestamp in ``column``, as ``name``; null if there is none.

    An as-of join without an equality: all distinct moments are dealt into ranges, a window per
    range carries the latest time forward, and each range starts with the latest time before
    it.  ``rows`` is read several times, so pass a written table.
    """
    asked = rows.where(F.col(column).isNotNull()).select(F.unix_micros(column).alias("_at"), F.lit(None).cast("long").alias("_time"))
    known = times.toDF("_t").where("_t is not null").select(F.unix_micros("_t").alias("_at"), F.unix_micros("_t").alias("_time"))
    moments = asked.unionByName(known).groupBy("_at").agg(F.max("_time").alias("_time"))
    dealt = moments.withColumn("_range", bucket_of(["_at"], sample_boundaries(moments, ["_at"], default_buckets(rows))))
    latest, before = None, {}
    for r in dealt.groupBy("_range").agg(F.max("_time").alias("latest")).orderBy("_range").collect():
        before[r["_range"]] = latest
        latest = latest if r.latest is None else r.latest
    so_far = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.max("_time").over(so_far), _literal_lookup(F.col("_range"), before, "long"))
    answers = dealt.select(F.timestamp_micros("_at").alias(column), F.timestamp_micros(found).alias(name))
    return rows.join(answers, column, "left")
