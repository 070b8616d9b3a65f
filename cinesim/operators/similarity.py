"""Cosine similarity of items' term-count vectors.

score(a, b) = sum_t n_a,t * n_b,t / sqrt(sum_t n_a,t^2 * sum_t n_b,t^2)

Dot products and squared norms are exact integer sums; an item with no
vocabulary terms scores 0 with everything, itself included.

Three plans compute the same numbers:

* **seeded** -- one item against all: the seed's postings (at most the
  vocabulary size) are broadcast and joined to the postings, linear in the
  corpus.  Used when one title is asked for.
* **term self-join** -- postings joined to themselves on ``term_id`` and summed.
  Produces sum over terms of df^2 rows, so a common term makes it quadratic in
  that term's document frequency.  Kept for small corpora and as a check.
* **tiled** -- items are cut into blocks, and each block is stored as one row.  A
  Cartesian product of the stored blocks with themselves brings every two blocks
  (i <= j, by symmetry) together, where NumPy multiplies them.  Its tasks read the
  blocks again instead of shuffling them, so the postings are shuffled once, however
  many blocks they meet.  A task reduces all its tiles before it returns rows, and its
  memory is bounded by the block size times the vocabulary size.  Used for all-pairs work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesim.sources.store import new_run_dir, write_table

DEFAULT_BLOCK = 1024
#: Blocks are stored in so many files, or in more if these would hold more blocks than ``FILE_BLOCKS``; tasks read one or
#: more of them for each side.  Every task returns the best of all its items, so the rows to merge grow with the number of files.
BLOCK_FILES = 16
FILE_BLOCKS = 32
#: Terms that more items of a block have are multiplied as dense columns, the others posting by posting.
RARE_ITEMS = 32
#: Sums of whole numbers below this are exact in 32-bit floats.
EXACT_FLOAT = 1 << 24
MEMBER_TERM = -1  # marker posting: the item belongs to a side even if it has no terms
#: Rows of the pair table that one task sorts and writes.
PAIR_ROWS_PER_TASK = 4_000_000

PAIR_SCHEMA = T.StructType(
    [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()), T.StructField("score", T.DoubleType())]
)


def squared_norms(postings: DataFrame) -> DataFrame:
    return postings.groupBy("pos").agg(F.sum(F.col("n") * F.col("n")).alias("ss"))


def cosine(dot, ss_a, ss_b):
    """Score from an integer dot product and two integer squared norms (0 when either norm is 0)."""
    den = F.sqrt(ss_a.cast("double") * ss_b.cast("double"))
    return F.when(den > 0, dot.cast("double") / den).otherwise(F.lit(0.0))


def seeded_scores(items: DataFrame, postings: DataFrame, seed_pos: int) -> DataFrame:
    """``pos, score`` of every item against one seed, zeros included."""
    seed = postings.where(F.col("pos") == F.lit(seed_pos)).select("term_id", F.col("n").alias("sn"))
    # The seed's postings have at most one row per vocabulary term.
    dots = (
        postings.join(F.broadcast(seed), "term_id")
        .groupBy("pos")
        .agg(F.sum(F.col("n") * F.col("sn")).alias("dot"))
    )
    norms = squared_norms(postings)
    seed_ss = seed.agg(F.sum(F.col("sn") * F.col("sn"))).first()[0] or 0
    scored = dots.join(norms, "pos").select(
        "pos", cosine(F.col("dot"), F.col("ss"), F.lit(seed_ss).cast("long")).alias("score")
    )
    return (
        items.select("pos")
        .join(scored, "pos", "left")
        .select("pos", F.coalesce("score", F.lit(0.0)).alias("score"))
    )


def self_join_scores(postings: DataFrame) -> DataFrame:
    """``src, dst, score`` for every ordered pair sharing a term (term self-join plan)."""
    a = postings.select(F.col("pos").alias("src"), "term_id", F.col("n").alias("na"))
    b = postings.select(F.col("pos").alias("dst"), "term_id", F.col("n").alias("nb"))
    dots = a.join(b, "term_id").groupBy("src", "dst").agg(F.sum(F.col("na") * F.col("nb")).alias("dot"))
    norms = squared_norms(postings)
    na = norms.select(F.col("pos").alias("src"), F.col("ss").alias("ss_a"))
    nb = norms.select(F.col("pos").alias("dst"), F.col("ss").alias("ss_b"))
    return (
        dots.join(na, "src")
        .join(nb, "dst")
        .select("src", "dst", cosine(F.col("dot"), F.col("ss_a"), F.col("ss_b")).alias("score"))
        .where(F.col("score") > 0)
    )


def stored_blocks(postings: DataFrame, n_items: int, block: int, of: Column | None = None, within: str | None = None) -> DataFrame:
    """One stored row per block of items: ``number``, the items' positions and their postings, packed by term.

    Blocks hold ``block`` consecutive positions, or the items with equal ``of``.  With ``within``
    blocks hold items of one value of this column and carry it.
    """
    keys = ["number"] if within is None else ["number", within]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        items, row = np.unique(rows["pos"].to_numpy(), return_inverse=True)
        terms, n = rows["term_id"].to_numpy(), rows["n"].to_numpy()
        by_term = np.argsort(terms, kind="stable")
        by_term = by_term[terms[by_term] != MEMBER_TERM]
        cells = np.stack([row[by_term], terms[by_term], n[by_term]]).astype(np.int32)
        return rows[keys].head(1).assign(items=[items.astype(np.int64).tobytes()], cells=[cells.tobytes()])

    number = (F.floor(F.col("pos") / F.lit(block)) if of is None else of).cast("int").alias("number")
    keyed = postings.select(number, *keys[1:], "pos", "term_id", "n")
    n_blocks = max(1, math.ceil(n_items / block))
    files = min(n_blocks, max(BLOCK_FILES, math.ceil(n_blocks / FILE_BLOCKS)))
    schema = "".join(f"{k} int, " for k in keys) + "items binary, cells binary"
    packed = keyed.repartition(files, *keys).groupBy(*keys).applyInPandas(pack, schema)
    return write_table(packed, f"{new_run_dir(postings.sparkSession, 'blocks')}/blocks")


def unpacked(items: bytes, cells: bytes) -> SimpleNamespace:
    """A stored block, with its frequent terms as dense rows over the items."""
    pos = np.frombuffer(items, np.int64)
    row, term, n = np.frombuffer(cells, np.int32).reshape(3, -1)
    terms, start, found = np.unique(term, return_index=True, return_counts=True)
    squares = np.bincount(row, weights=n.astype(np.float64) ** 2, minlength=len(pos))
    frequent = np.flatnonzero(found > RARE_ITEMS)
    place = np.full(len(terms), -1)
    place[frequent] = np.arange(len(frequent))
    at = np.repeat(place, found)
    dense = np.zeros((len(frequent), len(pos)), np.float32 if squares.max(initial=0) < EXACT_FLOAT else np.float64)
    dense[at[at >= 0], row[at >= 0]] = n[at >= 0]
    return SimpleNamespace(pos=pos, row=row, n=n, terms=terms, start=start, found=found, squares=squares, place=place, dense=dense)


def block_scores(a: SimpleNamespace, b: SimpleNamespace) -> np.ndarray:
    """Scores of all items of ``a`` (rows) with all items of ``b`` (columns).

    Dot products are sums of whole numbers, none above the root of the product of two squared norms, so they are exact.
    """
    _, i, j = np.intersect1d(a.terms, b.terms, assume_unique=True, return_indices=True)
    both = (a.place[i] >= 0) & (b.place[j] >= 0)
    dot = a.dense[a.place[i[both]]].T @ b.dense[b.place[j[both]]]
    i, j = i[~both], j[~both]
    pairs = a.found[i] * b.found[j]
    nth = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    width = np.repeat(b.found[j], pairs)
    at_a, at_b = np.repeat(a.start[i], pairs) + nth // width, np.repeat(b.start[j], pairs) + nth % width
    np.add.at(dot, (a.row[at_a], b.row[at_b]), (a.n[at_a].astype(dot.dtype) * b.n[at_b]).astype(dot.dtype))
    norms = np.sqrt(a.squares[:, None] * b.squares[None, :])
    return np.divide(dot, norms, out=np.zeros(dot.shape), where=norms > 0)


Tiles = Iterator[tuple[SimpleNamespace, SimpleNamespace]]


def over_tiles(left: DataFrame, right: DataFrame, met: str, run: Callable[[Tiles], Iterator[pd.DataFrame]], schema) -> DataFrame:
    """What ``run`` makes of all the pairs of blocks of a task.

    ``left`` and ``right`` are stored blocks, and ``met`` says of ``a`` and ``b`` which of them meet.
    A block that meets itself comes as one object.
    """
    a, b = left.alias("a"), right.alias("b")
    same = left is right

    def tiles(batches: Iterator[pd.DataFrame]) -> Tiles:
        held, first = None, None
        for rows in batches:
            for items_a, cells_a, items_b, cells_b in rows.itertuples(index=False):
                if held != (items_a, cells_a):
                    held, first = (items_a, cells_a), unpacked(items_a, cells_a)
                yield first, first if same and held == (items_b, cells_b) else unpacked(items_b, cells_b)

    # The hint asks for a Cartesian product, which reads the stored blocks again and shuffles nothing.
    pairs = a.join(b.hint("shuffle_replicate_nl"), F.expr(met))
    pairs = pairs.select(*[F.col(f"{t}.{c}").alias(f"{c}_{t}") for t in "ab" for c in ("items", "cells")])
    return pairs.mapInPandas(lambda batches: run(tiles(batches)), schema)


def over_all_pairs(postings: DataFrame, n_items: int, block: int, run: Callable[[Tiles], Iterator[pd.DataFrame]], schema) -> DataFrame:
    """:func:`over_tiles` for every two blocks of the items, in one order, and every block with itself."""
    blocks = stored_blocks(postings, n_items, block)
    return over_tiles(blocks, blocks, "a.number <= b.number", run, schema)


def keep_best(best: dict, block: SimpleNamespace, scores: np.ndarray, columns: np.ndarray, keep: int) -> None:
    """Merge a tile's scores into the ``keep`` best that ``best`` has for each item of ``block``: by score, then position.

    ``columns`` are the positions that the scores belong to, ascending.
    """
    n = len(block.pos)
    key = block.pos.tobytes()
    if key in best:
        pos, kept, kept_pos = best[key]
        least = kept[:, -1]
    else:
        pos, kept, kept_pos = block.pos, np.full((n, keep), -1.0), np.full((n, keep), np.iinfo(np.int64).max)
        least = np.partition(scores, -keep, axis=1)[:, -keep] if keep < scores.shape[1] else kept[:, -1]
    good = scores >= least[:, None]
    good[:, keep:] &= scores[:, keep:] > 0  # of equal zeros, only the first can stay
    r, c = np.nonzero(good)
    row = np.concatenate([np.repeat(np.arange(n), keep), r])
    value, where = np.concatenate([kept.ravel(), scores[r, c]]), np.concatenate([kept_pos.ravel(), columns[c]])
    order = np.lexsort((where, -value, row))
    chosen = order[np.searchsorted(row[order], np.arange(n))[:, None] + np.arange(keep)]
    best[key] = pos, value[chosen], where[chosen]


def best_rows(best: dict) -> Iterator[pd.DataFrame]:
    for pos, kept, kept_pos in best.values():
        r, c = np.nonzero(kept >= 0)
        yield pd.DataFrame({"src": pos[r], "dst": kept_pos[r, c], "score": kept[r, c]})


def _term_ids(pdf: pd.DataFrame) -> np.ndarray:
    # A block with no postings arrives as an empty frame without columns.
    return pdf["term_id"].to_numpy() if len(pdf) else np.empty(0, dtype=np.int64)


def _dense(pdf: pd.DataFrame, lo: int, hi: int, terms: np.ndarray) -> np.ndarray:
    m = np.zeros((hi - lo, len(terms)), dtype=np.float64)
    if len(pdf) and len(terms):
        rows = pdf["pos"].to_numpy() - lo
        cols = np.searchsorted(terms, pdf["term_id"].to_numpy())
        m[rows, cols] = pdf["n"].to_numpy().astype(np.float64)
    return m


def tile_scores(key, left: pd.DataFrame, right: pd.DataFrame, block: int, n_items: int):
    ti, tj = int(key[0]), int(key[1])
    lo_i, hi_i = ti * block, min((ti + 1) * block, n_items)
    lo_j, hi_j = tj * block, min((tj + 1) * block, n_items)
    terms = np.union1d(_term_ids(left), _term_ids(right))
    a = _dense(left, lo_i, hi_i, terms)
    b = _dense(right, lo_j, hi_j, terms)
    # Counts are small integers, so float64 products and sums are exact.
    dot = a @ b.T
    ss_a = np.einsum("ij,ij->i", a, a)
    ss_b = np.einsum("ij,ij->i", b, b)
    den = np.sqrt(ss_a[:, None] * ss_b[None, :])
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = np.where(den > 0, dot / np.where(den > 0, den, 1.0), 0.0)
    return ti, tj, lo_i, lo_j, scores


def tiled_pair_scores(postings: DataFrame, n_items: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``src, dst, score`` for every ordered pair with a positive score, diagonal included."""

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        for a, b in tiles:
            s = block_scores(a, b)
            r, c = np.nonzero(s)
            yield pd.DataFrame({"src": a.pos[r], "dst": b.pos[c], "score": s[r, c]})
            if a is not b:
                yield pd.DataFrame({"src": b.pos[c], "dst": a.pos[r], "score": s[r, c]})

    return over_all_pairs(postings, n_items, block, run, PAIR_SCHEMA)


def tiled_candidates(
    postings: DataFrame, n_items: int, keep: int, block: int = DEFAULT_BLOCK, half: bool = False
) -> DataFrame:
    """``src, dst, score``: each seed's ``keep`` best items among those that it meets in one task.

    Merging these over all tasks (:func:`top_per_seed`) gives each seed's
    exact ``keep`` best over all items, without materialising all pairs.
    With ``half`` the scores are first rounded to binary16 (ties to even) and
    ranked on the rounded values.
    """

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        best = {}
        for a, b in tiles:
            s = block_scores(a, b)
            if half:
                s = s.astype(np.float16).astype(np.float64)
            keep_best(best, a, s, b.pos, keep)
            if a is not b:
                keep_best(best, b, s.T, a.pos, keep)
        yield from best_rows(best)

    found = over_all_pairs(postings, n_items, block, run, PAIR_SCHEMA)
    return found.withColumn("score", F.col("score").cast("float")) if half else found


def top_per_seed(
    candidates: DataFrame, n_items: int, keep: int, seeds: DataFrame | None = None, first: Sequence[int] | None = None
) -> DataFrame:
    """``src, dst, score, rank``: each seed's ``keep`` best candidates, ranked 1..keep.

    Order is score descending, then ``dst`` ascending.  Every seed (positions
    are dense, ``0 .. n_items-1``) also gets zero-score candidates at positions
    ``0 .. keep-1``: at most m of those can be among the seed's m positive
    scores, so the zeros a short list needs are always present, even for a
    seed with no terms.  A ``row_number`` filter is planned as a window group
    limit, which keeps only ``keep`` rows per seed on the map side before the
    shuffle.  ``seeds`` (a ``pos`` column) restricts the padding to some seeds;
    ``first`` names the first ``keep`` positions where they aren't ``0 .. keep-1``.
    """
    spark = candidates.sparkSession
    score_type = candidates.schema["score"].dataType
    w = Window.partitionBy("src").orderBy(F.desc("score"), F.asc("dst"))
    # Limit first: the window group limit keeps `keep` rows per seed before the shuffle.
    best = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep).drop("rank")
    first = range(min(keep, n_items)) if first is None else first
    seed_pos = spark.range(n_items).select(F.col("id").alias("pos")) if seeds is None else seeds.select("pos")
    padding = seed_pos.select(
        F.col("pos").alias("src"),
        F.explode(F.array(*[F.lit(p) for p in first]).cast("array<bigint>")).alias("dst"),
        F.lit(0.0).cast(score_type).alias("score"),
    )
    merged = best.unionByName(padding).groupBy("src", "dst").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep)


def cluster_by_src(pairs: DataFrame, n_items: int, rows_per_task: int = PAIR_ROWS_PER_TASK) -> DataFrame:
    """Lay out pair rows so each output file holds whole, sorted ranges of ``src``.

    A seed has up to ``n_items`` rows, so the more items there are, the fewer seeds
    share a range, and the rows of a task stay about the same.  Rows are
    hash-partitioned on their range (consecutive positions), so
    a lookup by ``src`` touches one file and its row groups are skipped by
    their min/max statistics.  Unlike a sampled range partitioning, this
    needs no extra pass over the (expensive) input.
    """
    seeds = max(1, rows_per_task // max(1, n_items))
    return (
        pairs.repartition(max(1, math.ceil(n_items / seeds)), F.floor(F.col("src") / F.lit(seeds)))
        .sortWithinPartitions("src", "dst")
    )


def score_histogram(pair_scores: DataFrame, n_items: int) -> DataFrame:
    """Pairs of distinct items per tenth of score; bucket 0 holds the zero pairs.

    Only positive pairs are stored; the zero bucket is the remainder of
    ``N * (N - 1)`` and needs no pair rows.
    """
    off = pair_scores.where(F.col("src") != F.col("dst"))
    counts = off.groupBy(F.least(F.ceil(F.col("score") * 10), F.lit(10)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    spark = pair_scores.sparkSession
    buckets = spark.range(0, 11).select(F.col("id").cast("int").alias("bucket"))
    total = n_items * (n_items - 1)
    # At most 11 buckets exist, so the counts are broadcast.
    filled = buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")
    )
    positive = filled.where(F.col("bucket") > 0).agg(F.sum("pairs")).first()[0] or 0
    return filled.select(
        "bucket", F.when(F.col("bucket") == 0, F.lit(total - positive)).otherwise(F.col("pairs")).alias("pairs")
    )


def tiled_pairs_at_least(postings: DataFrame, n_items: int, threshold: float, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``src, dst, score`` for pairs of distinct items, ``src < dst``, with score at least ``threshold``.

    The threshold is applied inside each tile, so only qualifying pairs leave it.
    """

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        for a, b in tiles:
            s = block_scores(a, b)
            ok = (s >= threshold) & (s > 0)
            if a is b:
                ok = np.triu(ok, k=1)
            r, c = np.nonzero(ok)
            yield pd.DataFrame({"src": a.pos[r], "dst": b.pos[c], "score": s[r, c]})

    return over_all_pairs(postings, n_items, block, run, PAIR_SCHEMA)


HISTOGRAM_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("pairs", T.LongType())])


def tiled_histogram(postings: DataFrame, n_items: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``bucket, pairs`` over ordered pairs of distinct items with a positive score.

    Bucket b in 1..10 holds (b-1)/10 < score <= b/10.  Each task reduces all its
    tiles to ten counts, so no pair rows are ever materialised; zero pairs are
    the remainder of ``N * (N - 1)``.
    """

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        counts = np.zeros(11, np.int64)
        for a, b in tiles:
            s = block_scores(a, b)
            if a is b:
                np.fill_diagonal(s, 0.0)  # an item with itself is not part of the population
            buckets = np.minimum(np.ceil(s * 10), 10).astype(np.int64)
            counts += (1 if a is b else 2) * np.bincount(buckets.ravel(), minlength=11)
        yield pd.DataFrame({"bucket": np.arange(1, 11, dtype=np.int32), "pairs": counts[1:]})

    per_task = over_all_pairs(postings, n_items, block, run, HISTOGRAM_SCHEMA)
    return per_task.groupBy("bucket").agg(F.sum("pairs").cast("long").alias("pairs"))


def with_members(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Postings plus one marker row per member position (``members`` has ``pos``)."""
    marks = members.select("pos", F.lit(MEMBER_TERM).alias("term_id"), F.lit(0).cast("long").alias("n"))
    return postings.select("pos", "term_id", "n").unionByName(marks)


def tiled_candidates_between(rows: DataFrame, cols: DataFrame, n_items: int, keep: int, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``src, dst, score``: for each seed of ``rows``, its ``keep`` best items among ``cols``, per task.

    Both sides are postings.  Marker rows (:func:`with_members`) let items without terms
    take part, with score 0.
    """

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        best = {}
        for a, b in tiles:
            keep_best(best, a, block_scores(a, b), b.pos, keep)
        yield from best_rows(best)

    return over_tiles(stored_blocks(rows, n_items, block), stored_blocks(cols, n_items, block), "true", run, PAIR_SCHEMA)


BIN_SCHEMA = T.StructType(
    [T.StructField("bin", T.IntegerType()), T.StructField("pairs", T.LongType()), T.StructField("top", T.DoubleType())]
)


def tiled_score_bins(postings: DataFrame, n_items: int, bins: int = 1 << 16, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``bin, pairs, top`` over ordered pairs of distinct items with a positive score.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)`` (a score of 1 goes
    to the last bin); ``top`` is the largest score in it.  Each task reduces all
    its tiles to at most ``bins`` rows, so no pair rows are materialised;
    zero pairs are the remainder of ``N * (N - 1)``.
    """

    def run(tiles: Tiles) -> Iterator[pd.DataFrame]:
        counts, top = np.zeros(bins, np.int64), np.full(bins, -1.0)
        for a, b in tiles:
            s = block_scores(a, b)
            if a is b:
                np.fill_diagonal(s, 0.0)
            v = s[s > 0]
            found = np.minimum((v * bins).astype(np.int64), bins - 1)
            counts += (1 if a is b else 2) * np.bincount(found, minlength=bins)
            np.maximum.at(top, found, v)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bin": used.astype(np.int32), "pairs": counts[used], "top": top[used]})

    per_task = over_all_pairs(postings, n_items, block, run, BIN_SCHEMA)
    return per_task.groupBy("bin").agg(F.sum("pairs").cast("long").alias("pairs"), F.max("top").alias("top"))
