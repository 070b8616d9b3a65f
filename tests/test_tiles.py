"""Every two blocks of items meet, yet their postings are shuffled once and a task returns no more than its best."""

from __future__ import annotations

import numpy as np
import pytest

from cinesim.operators import similarity

N, KEEP = 90, 6


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up term counts: frequent and rare terms, an item without terms, equal items and one with very large counts."""
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 4, (N, 40)) * (rng.random((N, 40)) < np.linspace(0.95, 0.02, 40))
    counts[7], counts[50], counts[3] = 0, counts[20], counts[3] * 9001
    rows = [(int(i), int(t), int(counts[i, t])) for i, t in zip(*np.nonzero(counts), strict=True)]
    squares = (counts.astype(float) ** 2).sum(axis=1)
    norms = np.sqrt(squares[:, None] * squares[None, :])
    scores = np.divide(counts @ counts.T, norms, out=np.zeros((N, N)), where=norms > 0)
    return spark.createDataFrame(rows, "pos bigint, term_id int, n bigint"), scores


@pytest.mark.parametrize("block", [4, 70, 1024])
def test_best_items_are_exact(made_up, block):
    postings, scores = made_up
    top = similarity.top_per_seed(similarity.tiled_candidates(postings, N, KEEP, block), N, KEEP)
    got = {(r["src"], r["rank"]): (r["dst"], r["score"]) for r in top.collect()}
    for seed in range(N):
        order = np.argsort(-scores[seed], kind="stable")[:KEEP]
        assert [got[seed, rank + 1] for rank in range(KEEP)] == [(d, scores[seed, d]) for d in order]


def test_postings_are_not_copied_for_every_block(made_up):
    """With 23 blocks, each item once had its best of every block; now it has the best of every task."""
    postings, _ = made_up
    found = similarity.tiled_candidates(postings, N, KEEP, 4)
    assert "CartesianProduct" in found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    tasks = found.rdd.getNumPartitions()
    assert found.count() <= 2 * KEEP * N * max(1, round(tasks**0.5))


def test_histogram_and_bins_count_every_pair(made_up):
    postings, scores = made_up
    off = scores[~np.eye(N, dtype=bool)]
    wanted = np.bincount(np.minimum(np.ceil(off * 10), 10).astype(int), minlength=11)
    got = {r["bucket"]: r["pairs"] for r in similarity.tiled_histogram(postings, N, 16).collect()}
    assert [got.get(b, 0) for b in range(1, 11)] == wanted[1:].tolist()
    bins = similarity.tiled_score_bins(postings, N, 8, 16).collect()
    assert sum(r["pairs"] for r in bins) == (off > 0).sum()
    assert max(r["top"] for r in bins) == off.max()
