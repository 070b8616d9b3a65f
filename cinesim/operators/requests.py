"""Operators over the log of title lookups.

The log is the large, fast-growing table: one title (``The Quiet Lantern`` in
the sample logs) can carry a tenth or more of all rows, and retried requests
are logged twice.  So every job first removes repeats by ``request_id`` (a
partial aggregation: copies collapse on the map side), aggregations rely on
map-side combining, and the join of lookups to their answers salts hot titles.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesim.functions.text import WHITESPACE_CLASS
from cinesim.operators.partitioning import bucket_of, default_buckets, salted_join, sample_boundaries

REQUEST_COLUMNS = ["request_id", "session_id", "requested_at", "received_at", "title", "client"]


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (rows sharing one are copies of a retried request).

    Keyed on the id alone, so it plans as an aggregation on one long key with
    a map-side partial step; measured faster than a whole-row ``distinct``,
    which hashes every string and timestamp column.
    """
    return requests.dropDuplicates(["request_id"])


def fold_title(c):
    """Title with surrounding white space removed and Unicode lower-casing, for near-miss reports."""
    ws = "[" + WHITESPACE_CLASS + "]+"
    return F.lower(F.regexp_replace(c, f"^{ws}|{ws}$", ""))


def unresolved(requests: DataFrame, item_titles: DataFrame) -> DataFrame:
    """Requests whose title is null or carried by no item, with a case/space-folded near-match flag."""
    titles = item_titles.select("title").distinct()
    known = titles.select("title", F.lit(True).alias("_known"))
    folded = titles.select(fold_title(F.col("title")).alias("_fold")).distinct().withColumn("_near", F.lit(True))
    r = requests.join(known, "title", "left").where(F.col("_known").isNull())
    r = r.withColumn("_fold", fold_title(F.col("title"))).join(folded, "_fold", "left")
    return r.select(
        "request_id",
        "title",
        F.when(F.col("title").isNull(), F.lit("null")).otherwise(F.lit("unknown")).alias("reason"),
        F.when(F.col("title").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_near"), F.lit(False)))
        .alias("folded_match"),
    )


def counts_by_title(requests: DataFrame, item_titles: DataFrame) -> DataFrame:
    """Requests and sessions per non-null title as sent, and whether the title resolves."""
    per = requests.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_distinct("session_id").cast("long").alias("sessions"),
    )
    known = item_titles.select("title").distinct().withColumn("resolved", F.lit(True))
    return per.join(known, "title", "left").select(
        "title", "requests", "sessions", F.coalesce("resolved", F.lit(False)).alias("resolved")
    )


def hourly_top_titles(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested titles of each UTC hour (count descending, then title)."""
    hour = 3600 * 1_000_000
    # Epoch arithmetic aligns hours to UTC whatever the session time zone.
    start = F.timestamp_micros(F.floor(F.unix_micros("requested_at") / F.lit(hour)) * F.lit(hour))
    per = (
        requests.where(F.col("title").isNotNull())
        .groupBy(start.alias("hour_start"), "title")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))
    )
    w = Window.partitionBy("hour_start").orderBy(F.desc("requests"), F.asc("title"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour_start", F.col("rank").cast("int"), "title", "requests")
    )


SESSION_CHUNK_MINUTES = 60


def session_bursts(requests: DataFrame, gap_minutes: int = 30, chunk_minutes: int = SESSION_CHUNK_MINUTES) -> DataFrame:
    """Bursts of each session's requests separated by ``gap_minutes`` or more of quiet.

    A session is cut into chunks of ``chunk_minutes`` of event time, so even a
    session holding a large share of the log is spread over many tasks.
    Bursts are found within each chunk, then bursts of consecutive chunks are
    stitched when the quiet between them is shorter than the gap; the
    stitching window runs over bursts, not requests.
    """
    gap = gap_minutes * 60 * 1_000_000
    chunk = chunk_minutes * 60 * 1_000_000
    rows = requests.select(
        "session_id", "request_id", "title", F.unix_micros("requested_at").alias("t")
    ).withColumn("_chunk", F.floor(F.col("t") / F.lit(chunk)))
    w1 = Window.partitionBy("session_id", "_chunk").orderBy("t", "request_id")
    local = rows.withColumn(
        "_lb",
        F.sum(F.when((F.col("t") - F.lag("t").over(w1)) < gap, F.lit(0)).otherwise(F.lit(1))).over(
            w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    spans = local.groupBy("session_id", "_chunk", "_lb").agg(F.min("t").alias("_s"), F.max("t").alias("_e"))
    w2 = Window.partitionBy("session_id").orderBy("_s")
    stitched = spans.withColumn(
        "_gb",
        F.sum(F.when((F.col("_s") - F.lag("_e").over(w2)) < gap, F.lit(0)).otherwise(F.lit(1))).over(
            w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).select("session_id", "_chunk", "_lb", "_gb")
    return local.join(stitched, ["session_id", "_chunk", "_lb"]).groupBy("session_id", "_gb").agg(
        F.timestamp_micros(F.min("t")).alias("burst_start"),
        F.timestamp_micros(F.max("t") + F.lit(gap)).alias("burst_end"),
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_distinct("title").cast("long").alias("titles"),
    ).drop("_gb")


def late_requests(requests: DataFrame, max_lag_minutes: int = 120) -> DataFrame:
    """Requests whose event time is more than ``max_lag_minutes`` behind the log's event-time front.

    The front of a request is the latest ``requested_at`` among requests
    received strictly earlier.  Arrival times are first reduced to one row
    each (with their latest event time), then a running maximum is taken per
    range bucket of arrival time and carried across buckets, so no step
    orders the whole log in one task.
    """
    r = requests.select(
        "request_id",
        "requested_at",
        "received_at",
        F.unix_micros("requested_at").alias("req_us"),
        F.unix_micros("received_at").alias("rcv_us"),
    )
    arrivals = r.groupBy("rcv_us").agg(F.max("req_us").alias("mx"))
    bounds = sample_boundaries(arrivals, ["rcv_us"], default_buckets(arrivals))
    bucketed = arrivals.withColumn("_b", bucket_of(["rcv_us"], bounds))
    maxima = {row["_b"]: row["m"] for row in bucketed.groupBy("_b").agg(F.max("mx").alias("m")).collect()}
    carried, running = {}, None
    for b in sorted(maxima):
        carried[b] = running
        running = maxima[b] if running is None else max(running, maxima[b])
    pairs = []
    for b, v in carried.items():
        if v is not None:
            pairs += [F.lit(b), F.lit(v)]
    before = F.element_at(F.create_map(*pairs), F.col("_b")) if pairs else F.lit(None).cast("long")
    w = Window.partitionBy("_b").orderBy("rcv_us").rowsBetween(Window.unboundedPreceding, -1)
    fronts = bucketed.select("rcv_us", F.greatest(F.max("mx").over(w), before).alias("front_us"))
    limit = max_lag_minutes * 60 * 1_000_000
    return (
        r.join(fronts, "rcv_us")
        .where(F.col("front_us") - F.col("req_us") > F.lit(limit))
        .select(
            "request_id",
            "requested_at",
            "received_at",
            F.timestamp_micros("front_us").alias("front"),
            F.floor((F.col("front_us") - F.col("req_us")) / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
    )


EXACT_BELOW = 1000
APPROX_RSD = 0.01


def approx_distinct_titles(requests: DataFrame, rsd: float = APPROX_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct non-null titles per client, 0 without any: HyperLogLog++ estimates, made exact for small clients.

    Clients whose estimate is under twice ``exact_below`` are recounted
    exactly; their distinct (client, title) pairs are few by that bound.
    """
    estimated = requests.groupBy("client").agg(F.approx_count_distinct("title", rsd).alias("estimate"))
    # Clients that are few in titles give few pairs; the join keeps the clients apart without listing them.
    few = estimated.where(F.col("estimate") < 2 * exact_below).select(F.col("client").alias("_client"))
    pairs = requests.join(few, F.col("client").eqNullSafe(F.col("_client")))
    exact = pairs.groupBy("_client").agg(F.count_distinct("title").alias("exact"))
    return estimated.join(exact, F.col("client").eqNullSafe(F.col("_client")), "left").select(
        "client", F.coalesce("exact", "estimate").cast("long").alias("distinct_titles")
    )


MG_COUNTERS = 400


def _misra_gries_partition(batches, counters: int):
    summary: dict = {}
    for pdf in batches:
        counts = pdf["title"].dropna().value_counts()
        for title, n in counts.items():
            summary[title] = summary.get(title, 0) + int(n)
        if len(summary) > counters:
            cut = sorted(summary.values(), reverse=True)[counters]
            summary = {t: c - cut for t, c in summary.items() if c > cut}
    yield pd.DataFrame({"title": list(summary.keys()), "est": list(summary.values())}, columns=["title", "est"])


def heavy_hitters(requests: DataFrame, share: float = 0.01, counters: int = MG_COUNTERS) -> DataFrame:
    """Titles carrying at least ``share`` of non-null requests, found with mergeable frequent-item summaries.

    Each task keeps a Misra-Gries summary of at most ``counters`` titles; the
    summaries are merged by summing and the few candidates that can reach the
    share are counted exactly.  A summary undercounts by at most its input
    size over ``counters``, so with ``counters * share > 2`` every qualifying
    title stays a candidate.
    """
    titled = requests.where(F.col("title").isNotNull()).select("title")
    n = titled.count()
    if n == 0:
        return requests.sparkSession.createDataFrame([], "title string, requests bigint")
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("est", T.LongType())])
    summaries = titled.mapInPandas(lambda it: _misra_gries_partition(it, counters), schema)
    merged = summaries.groupBy("title").agg(F.sum("est").alias("est"))
    candidates = [r["title"] for r in merged.where(F.col("est") >= F.lit(share * n / 2)).collect()]
    if not candidates:
        return requests.sparkSession.createDataFrame([], "title string, requests bigint")
    exact = titled.where(F.col("title").isin(candidates)).groupBy("title").agg(F.count(F.lit(1)).alias("requests"))
    return exact.where(F.col("requests") >= F.lit(share * n)).select("title", F.col("requests").cast("long"))


def follow_through(shown: DataFrame, requests: DataFrame) -> DataFrame:
    """``rank, shown, followed``: recommendations shown, and those whose title the session looked up afterwards.

    ``shown`` has a row per recommendation: ``request_id, session_id, requested_at, rank, title``.
    Whether any later lookup matches depends only on the session's last one of that
    title, so each row meets at most one other, however often the session asked.
    """
    last = requests.where(F.col("title").isNotNull()).groupBy("session_id", "title").agg(F.max("requested_at").alias("last_at"))
    met = salted_join(shown, last, ["session_id", "title"], "left", spread_by=["request_id", "rank"])
    return met.groupBy("rank").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if(F.coalesce(F.col("last_at") > F.col("requested_at"), F.lit(False))).alias("followed")
    )


def resolution_by_client(requests: DataFrame, item_titles: DataFrame) -> DataFrame:
    """Per client: lookups, how many resolve exactly, carry no title, or miss only by case or surrounding spaces.

    Near misses point at clients that need title normalisation before lookup.
    Title sets are joined once per distinct title, and the per-client sums
    are partial aggregations.
    """
    titles = item_titles.select("title").distinct()
    folded = titles.select(fold_title(F.col("title")).alias("_fold")).distinct().withColumn("_near", F.lit(True))
    per_title = (
        requests.groupBy("client", "title").agg(F.count(F.lit(1)).alias("n"))
        .join(titles.withColumn("_known", F.lit(True)), "title", "left")
        .withColumn("_fold", fold_title(F.col("title")))
        .join(folded, "_fold", "left")
    )
    known = F.col("_known").isNotNull()
    return per_title.groupBy("client").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).cast("long").alias("resolved"),
        F.sum(F.when(F.col("title").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_titles"),
        F.sum(F.when(~known & F.col("title").isNotNull() & F.col("_near").isNotNull(), F.col("n")).otherwise(0))
        .cast("long")
        .alias("near_misses"),
    ).withColumn("resolved_share", F.col("resolved") / F.col("requests"))
