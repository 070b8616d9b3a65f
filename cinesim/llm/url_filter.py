"""URL filter: rules first, then gradient-boosted trees on lexical features.

A rule names a host and a path, such as ``example.com/de/``, and fits that host
and its subdomains where the path starts as the rule's does; the longest fitting
rule decides.  The URLs that rules decide are the labelled ones: trees trained on
them judge all others by length, depth, digits, entropy, parameters and by what
is known of their host's suffix.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: At most this many different labelled URLs are used for training, half of them for each verdict.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 12, 4


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL column; both are empty for null or without ``://``."""
    at = F.instr(F.col(url), F.lit("://"))
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def suffix_of(host: str | None) -> str:
    return ".".join((host or "").split(".")[-2:])


def lexical_features(url: str | None, host: str | None, path: str | None, suffixes: dict[str, tuple[float, float]]) -> list[float]:
    url, host, path = url or "", host or "", path or ""
    codes = np.bincount(np.frombuffer(url.encode("utf-8", "replace"), np.uint8), minlength=256)
    share = codes[codes > 0] / max(1, codes.sum())
    query = url.partition("?")[2].partition("#")[0]
    rows, blocked = suffixes.get(suffix_of(host), (0.0, 0.5))
    return [
        float(len(url)), float(len(host)), float(host.count(".")), float(sum(1 for part in path.split("/") if part)),
        float(codes[48:58].sum() / max(1, codes.sum())), float(-(share * np.log2(share)).sum()), float(query.count("&") + bool(query)),
        float(url.count("-")), float(np.log1p(rows)), blocked,
    ]


def judged_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages`` (page_id, url).

    Null URLs and those without ``://`` have an empty host and path and are left
    to the trees like any other without a rule.  If rules give no URL, or only
    one verdict, there is nothing to learn from and what is left is allowed.
    """
    host, path = host_and_path("url")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    parts = parts.withColumn("ruled", verdicts[F.col("rule")])
    sample = parts.where(F.col("rule").isNotNull()).select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))
    sample = sample.distinct()
    blocked, allowed = [sample.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(sample_rows // 2) for label in (1, 0)]
    known = blocked.unionByName(allowed).toPandas()
    by_suffix = known.groupby(known.host.map(suffix_of)).label.agg(["size", "sum"]) if len(known) else pd.DataFrame(columns=["size", "sum"])
    suffixes = {s: (float(n), float((k + 1) / (n + 2))) for s, n, k in by_suffix.itertuples()}

    @F.pandas_udf(ArrayType(DoubleType()))
    def lexical(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([lexical_features(*row, suffixes) for row in zip(url, host, path, strict=True)], dtype=object)

    features = array_to_vector(lexical("url", "host", "path"))
    if known.label.nunique() < 2:
        scored = parts.withColumn("block_score", F.lit(0.0))
    else:
        rows = pages.sparkSession.createDataFrame(known).select(features.alias("features"), "label")
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(rows)
        scored = model.transform(parts.withColumn("features", features)).withColumn("block_score", vector_to_array("probability")[1])
    judged = F.when(F.col("block_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "block_score")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages in ``folder``."""
    return judged_urls(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
