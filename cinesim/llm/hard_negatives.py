"""Hard negatives: for an anchor and a positive of its label, rows of other labels that score almost as high.

Vectors are rounded to integers, so scores are exact and ties are real.  Blocks of
anchors meet blocks of rows in a matrix product over a residue number system: the
components are reduced modulo several small primes, small enough for products and sums to
be exact in 32-bit floats, whose matrix product is the fastest there is.  Chinese remaindering puts the
signed scores together again.

Anchors are a stated share of all rows.  They come in blocks of bounded size, each sent to
all tasks, and every task keeps the best rows of its own part per anchor; no rows are
shuffled but these few.  A first pass finds the positives of the block's anchors, whose
scores set the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesim.sources.store import new_run_dir, write_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Percent of the positive's score that a negative must reach and may not exceed.
WINDOW = (50, 95)
#: Components of all anchors of a block, each eight bytes.
BLOCK_VALUES = 1 << 22
#: Anchors and rows that meet in one matrix product, and components that are summed in one.
TILE, DEPTH = (512, 4096), 1024
#: Sums below this are exact in 32-bit floats, and so are their remainders.
_EXACT = 1 << 22
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def moduli(dimensions: int, largest: int) -> list[int]:
    """The largest primes that keep sums of so many products exact, as many as scores from ``-largest`` to ``largest`` need."""
    top = 2 * int((_EXACT / max(1, min(dimensions, DEPTH))) ** 0.5) - 1
    found: list[int] = []
    for n in range(min(top, 2047), 2, -1):
        if prod(found) > 2 * largest:
            break
        if all(n % p for p in range(2, int(n**0.5) + 1)):
            found.append(n)
    return found


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return values - prime * np.rint(values / np.float32(prime))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """One matrix of 32-bit floats per prime."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given their residues."""
    digits: list[np.ndarray] = []
    total = np.zeros((len(a[0]), len(b[0])), np.int64)
    for k, p in enumerate(primes):
        parts = [balanced(a[k][:, i : i + DEPTH] @ b[k][:, i : i + DEPTH].T, p) for i in range(0, a[k].shape[1], DEPTH)]
        left = balanced(reduce(np.add, parts), p) if parts else np.zeros(total.shape, np.float32)
        # What the digits so far leave over, divided by the product of their primes.
        for q, digit in zip(primes, digits, strict=False):
            left = balanced((left - digit) * np.float32(pow(q, -1, p)), p)
        digits.append(left)
        total += left.astype(np.int64) * prod(primes[:k])
    return total


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector, square`` of the rows that take part, each id once.

    Components become ``floor(scale * x)``.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part.  Of rows that share an id, the one with the smallest
    label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    packed = known.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return packed.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").withColumn("square", square)


def matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), dimensions), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Searches:
    """The best rows for a block of anchors; each anchor has one or more searches with a window of scores of its own."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same_label: bool, keep: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lowest, self.highest = lowest, highest  # one row per anchor, one column per search
        self.same_label, self.keep = same_label, keep

    def hits(self, table: np.ndarray, ids: np.ndarray, labels: np.ndarray, first: int, lowest: np.ndarray) -> Iterator[pd.DataFrame]:
        """The best rows of a score table (anchors from number ``first`` on) for each search."""
        own = slice(first, first + len(table))
        fits = (self.labels[own, None] == labels) == self.same_label
        fits &= self.ids[own, None] != ids
        for search in range(lowest.shape[1]):
            good = fits & (table >= lowest[own, search, None]) & (table <= self.highest[own, search, None])
            some = np.flatnonzero(good.any(axis=1))
            if not len(some):
                continue
            good, part = good[some], np.where(good[some], table[some], _LOWEST)
            if table.shape[1] > self.keep:  # only the best of this table; rows are in the order of their ids, so the first of equals stay
                last = np.partition(part, -self.keep, axis=1)[:, -self.keep, None]
                above, equal = good & (part > last), good & (part == last)
                good = above | equal & (np.cumsum(equal, axis=1) <= self.keep - above.sum(axis=1)[:, None])
            anchor, row = np.nonzero(good)
            yield pd.DataFrame({"anchor": some[anchor] + first, "search": search, "score": part[anchor, row], "vec_id": ids[row]})

    def best(self, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["anchor", "search", "score", "vec_id"], ascending=[True, True, False, True])
        return found[found.groupby(["anchor", "search"]).cumcount() < self.keep]

    def run(self, batches: Iterator[pd.DataFrame], primes: list[int]) -> Iterator[pd.DataFrame]:
        anchors, dimensions = residues(self.vectors, primes), self.vectors.shape[1]
        starts = range(0, len(self.ids), TILE[0])
        kept = {i: pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor", "search", "score", "vec_id")}) for i in starts}
        lowest = self.lowest.copy()
        for batch in batches:
            for at in range(0, len(batch), TILE[1]):
                rows = batch.iloc[at : at + TILE[1]].sort_values("vec_id")
                right = residues(matrix(rows.vector, dimensions), primes)
                ids, labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
                for i in starts:
                    table = scores([m[i : i + TILE[0]] for m in anchors], right, primes)
                    new = list(self.hits(table, ids, labels, i, lowest))
                    if new:
                        kept[i] = best = self.best(pd.concat([kept[i], *new]))
                        last = best[best.groupby(["anchor", "search"]).cumcount() == self.keep - 1]
                        lowest[last.anchor, last.search] = last.score
        yield pd.concat(kept.values())


def best_rows(table: DataFrame, searches: Searches, primes: list[int]) -> DataFrame:
    """``anchor, search, score, vec_id, rank`` over the whole table: score descending, then ``vec_id``."""
    parts = {k: v for k, v in vars(searches).items()}
    shared, kind = table.sparkSession.sparkContext.broadcast(parts), Searches
    found = table.mapInPandas(lambda batches: kind(**shared.value).run(batches, primes), "anchor long, search long, score long, vec_id long")
    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.keep)


def percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """The whole part of a percentage, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``rows``.

    ``rows`` has the columns vec_id, embedding and label; see ``integer_vectors`` for those that
    take part.  An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each, the ``negatives`` best rows of other labels whose score lies in
    ``window``, in percent of the positive's score, are ranked from 1.  Equal scores are ordered by
    vec_id.  Anchors without positives, and positives without negatives, have no rows, and an
    empty table gives an empty result.  Vectors whose scores could exceed 64 bits raise an error.
    """
    spark, work_dir = rows.sparkSession, new_run_dir(rows.sparkSession, "hard-negatives")
    table = write_table(integer_vectors(rows), f"{work_dir}/vectors")
    anchors = table.where(is_anchor)
    dimensions, square = table.agg(F.max(F.size("vector")), F.max("square")).first()
    largest = int((square or 0) * (1 + 1e-9)) + 1
    if largest >= 2**62:
        raise ValueError("the components are too large for exact scores")
    primes, dimensions = moduli(dimensions or 1, largest), max(1, dimensions or 1)
    blocks = ceil(anchors.count() * dimensions / block_values)
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "vector").toPandas()
        if own.empty:
            continue
        ids, labels, vectors = own.vec_id.to_numpy(), own.label.to_numpy(), matrix(own.vector, dimensions)
        anywhere = np.full((len(own), 1), _LOWEST)
        found = best_rows(table, Searches(ids, labels, vectors, anywhere, np.full_like(anywhere, _HIGHEST), True, positives), primes).toPandas()
        lowest, highest = np.full((len(own), positives), _HIGHEST), np.full((len(own), positives), _LOWEST)  # nothing fits without a positive
        at, score = (found.anchor.to_numpy(), found["rank"].to_numpy() - 1), found.score.to_numpy()
        lowest[at], highest[at] = -percent_of(-score, window[0]), percent_of(score, window[1])
        chosen = best_rows(table, Searches(ids, labels, vectors, lowest, highest, False, negatives), primes)
        pairs = pd.DataFrame({"anchor": found.anchor, "search": found["rank"] - 1, "anchor_id": ids[found.anchor], "positive_id": found.vec_id, "positive_score": found.score})
        pairs = spark.createDataFrame(pairs, "anchor long, search long, anchor_id long, positive_id long, positive_score long")
        made = chosen.join(pairs, ["anchor", "search"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        result = result.unionByName(write_table(made, f"{work_dir}/block-{block}"))
    return result
