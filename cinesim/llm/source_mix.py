"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source is a stream of documents in hashed order.  The mix passes over it as
often as its target asks for; the last pass ends with the document whose end is
nearest to the target.  Every pass takes a document whole or not at all, and every
source with words gives at least one document.

Documents that start within the same span of words form a block.  A binary tree
over the output shards hands out the blocks of all passes: at every node a
multivariate hypergeometric draw decides how many blocks of each source go to
the left half of the shards.  Each shard so gets a random share of every source
while the totals stay exact.

The draw at a node depends only on the node, so every task can follow a block
from the root to its shard by itself.  Nothing is planned in one place but one
number per source and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesim.llm.permutation import permuted
from cinesim.llm.texts import WORD, mixed, read_documents

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_WORDS = 20_000_000
#: Every shard is sorted and written by so many tasks, a power of two.
SHARD_SLICES = 16
#: Every source is ordered in so many buckets, each sorted by one task.
BUCKETS = 256
#: Blocks grow once there are more of them than this; the draws need fewer than 10^9.
MOST_BLOCKS = 400_000_000

DRAWS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("repeat", "shard", "place")]))


def target_words(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source, given in order; ``weights`` repeat along the sources.

    The sources share ``share`` times all words by weight.  None gets over ``most``
    times its size; what it can't take is shared by weight among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), [i for i, n in enumerate(sizes) if n]
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = [i for i in open_ if unit * weight[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


@dataclass
class MixPlan:
    """What every task needs to know: small arrays with one entry per source, or source and bucket."""

    sources: dict[str | None, int]
    sizes: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray  # words of the source before each bucket
    block: int
    n_shards: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block)

    @property
    def passes(self) -> np.ndarray:
        """Whole passes over each source."""
        return np.floor(self.targets / np.maximum(1, self.sizes) + 1e-9).astype(np.int64)

    @property
    def rest(self) -> np.ndarray:
        """Words to take from each source after the whole passes."""
        return np.maximum(0, self.targets - self.passes * self.sizes)

    @property
    def rest_blocks(self) -> np.ndarray:
        return np.ceil(self.rest / self.block - 1e-9).astype(np.int64)

    @property
    def quotas(self) -> np.ndarray:
        """Blocks to draw per source, those of all passes."""
        return self.passes * self.blocks + self.rest_blocks

    def shards_of(self, source: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The shard of each draw, given its source and its number among the draws of that source."""
        shard = np.zeros(len(source), np.int64)
        nodes = [(0, self.n_shards, self.quotas, np.arange(len(source)), number)]
        while nodes:
            low, high, quotas, rows, number = nodes.pop()
            if high - low == 1 or not len(rows):
                shard[rows] = low
                continue
            middle = (low + high) // 2
            share = int(quotas.sum()) * (middle - low) // (high - low)
            left = np.random.default_rng([self.seed, low, high]).multivariate_hypergeometric(quotas, share, method="marginals")
            bound = left[source[rows]]
            goes = number < bound
            nodes.append((low, middle, left, rows[goes], number[goes]))
            nodes.append((middle, high, quotas - left, rows[~goes], (number - bound)[~goes]))
        return shard

    def draws(self, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> list[list[tuple[int, ...]]]:
        """The fields of ``DRAWS`` per document, which is given by its span of the source's words."""
        found: list[list[tuple[int, ...]]] = [[] for _ in size]
        passes = self.passes[source]
        in_rest = (start + size / 2 <= self.rest[source]) | ((passes == 0) & (start == 0))
        for turn in range(int(MOST_REPEATS) + 1):
            own = np.flatnonzero((size > 0) & ((turn < passes) | ((turn == passes) & in_rest)))
            of = source[own]
            count = np.where(turn < passes[own], self.blocks[of], self.rest_blocks[of])
            key = mixed(of.astype(np.uint64) * np.uint64(64) + np.uint64(turn + 1 + 4096 * self.seed))
            number = turn * self.blocks[of] + permuted(start[own] // self.block, count, key)
            shard = self.shards_of(of, number)
            place = (mixed(key + number.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            for i, *draw in zip(own.tolist(), shard.tolist(), place.tolist(), strict=True):
                found[i].append((turn, *draw))
        return found


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _mixed(documents: DataFrame, keep: Sequence[str], seed: int, block_words: int, shard_words: int) -> tuple[DataFrame, int]:
    """The result of ``mixed_documents`` and the number of shards."""
    spark = documents.sparkSession
    spread = F.xxhash64(F.col("doc_id"), F.lit(seed), F.length("text"))
    rows = documents.select(
        F.struct(*keep).alias("kept"), F.col("source"), word_count().alias("size"), spread.alias("spread"), F.pmod(spread, F.lit(BUCKETS)).cast("int").alias("bucket")
    )
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n")).collect()
    names = sorted({r.source for r in sums}, key=lambda s: (s is None, s or ""))
    number = {name: i for i, name in enumerate(names)}
    by_bucket = np.zeros((len(names), BUCKETS), np.int64)
    for r in sums:
        by_bucket[number[r.source], r.bucket] = r.n
    sizes = by_bucket.sum(axis=1)
    targets = np.array(target_words(sizes.tolist()))
    block = max(block_words, ceil(targets.sum() / MOST_BLOCKS))
    n_shards = max(1, ceil(targets.sum() / shard_words))
    plan = MixPlan(number, sizes, targets, np.cumsum(by_bucket, axis=1) - by_bucket, block, n_shards, seed)
    shared, kind = spark.sparkContext.broadcast(vars(plan)), MixPlan  # plain values, as workers may lack this package

    @F.pandas_udf(T.StructType([T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()), T.StructField("draws", DRAWS)]))
    def drawn(source: pd.Series, bucket: pd.Series, before: pd.Series, size: pd.Series) -> pd.DataFrame:
        p = kind(**shared.value)
        which = np.array([p.sources[None if pd.isna(s) else s] for s in source], np.int64)
        start = p.offsets[which, bucket.to_numpy()] + before.to_numpy()
        return pd.DataFrame({"source_size": p.sizes[which], "target": p.targets[which], "draws": p.draws(which, start, size.to_numpy())})

    order = Window.partitionBy("source", "bucket").orderBy("spread", "size", F.col("kept")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("before", F.sum("size").over(order) - F.col("size"))
    mix = placed.select("kept", "size", drawn("source", "bucket", "before", "size").alias("mix"))
    return mix.select("kept.*", "size", "mix.*"), n_shards


def mixed_documents(documents: DataFrame, keep: Sequence[str] = ("doc_id",), seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The columns ``keep`` of every document, its ``size`` in words, its source's size and target, and its draws.

    A draw is one copy of the document in the mix: which pass over the source takes
    it, its shard, and its place there (shards are read in the order of ``place``,
    which shuffles the blocks).  Sources are ordered by code point, null last.  Null and empty texts have no words and no draws,
    repeated rows are documents of their own, and reruns draw the same.
    """
    return _mixed(documents, keep, seed, block_words, shard_words)[0]


def mixed_texts(documents: DataFrame, seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mix as documents, with the columns ``doc_id, text, lang, source, n_chars``.

    Every pass over a source that takes a document gives it again, whole.  The rows
    come shard by shard, each in the order of its places: ``SHARD_SLICES`` partitions
    make up a shard.
    """
    mix, n_shards = _mixed(documents, ("doc_id", "text", "lang", "source"), seed, BLOCK_WORDS, shard_words)
    copies = mix.select("doc_id", "text", "lang", "source", F.explode("draws").alias("draw")).select("*", "draw.shard", "draw.place")
    # Places are spread evenly below 2^63.
    part = F.col("shard") * SHARD_SLICES + F.shiftright("place", 64 - SHARD_SLICES.bit_length())
    dealt = copies.withColumn("part", part.cast("int")).repartitionById(n_shards * SHARD_SLICES, "part").sortWithinPartitions("place", "doc_id")
    return dealt.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document in ``folder`` the mix takes, repeats counted."""
    taken = F.col("size") * F.size("draws")
    return mixed_documents(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
