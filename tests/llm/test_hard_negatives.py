"""Hard negatives against plain integer arithmetic over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesim.llm.hard_negatives import hard_negatives, moduli, residues, scores

SCHEMA = "vec_id long, embedding array<float>, label int, score double, anchor string"


def mined_by_force(rows, anchors, positives=5, negatives=3):
    known = {}
    for vec_id, x, label, *_ in rows:
        if None not in (vec_id, x, label) and all(v is not None and np.isfinite(v) for v in x):
            row = (label, [int(np.floor(256 * float(np.float32(v)))) for v in x])
            known[vec_id] = min(row, known.get(vec_id, row))
    found = []
    for a in known:
        if not anchors(a):
            continue
        label, own = known[a]
        ranked = sorted((-sum(p * q for p, q in zip(own, x)), i) for i, (_, x) in known.items() if i != a)
        for s, i in [r for r in ranked if known[r[1]][0] == label][:positives]:
            fits = [(n, k) for n, k in ranked if known[k][0] != label and 50 * -s <= 100 * -n <= 95 * -s]
            found += [(a, i, rank, k, -s, -n) for rank, (n, k) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("dimensions, top", [(1, 3), (5, 10**8), (64, 140), (2500, 30_000)])
def test_scores_are_exact(dimensions, top):
    rng = np.random.default_rng(dimensions)
    a, b = rng.integers(-top, top + 1, (7, dimensions)), rng.integers(-top, top + 1, (9, dimensions))
    a[0], b[0], b[1] = top, top, -top
    primes = moduli(dimensions, dimensions * top**2)
    assert len(primes) > (top > 3) and (scores(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def invented_vectors():
    rng = np.random.default_rng(8)
    rows = [(i, np.round(rng.normal(0.2, 0.3, 6), 1).tolist(), int(rng.integers(0, 4)), 0.5, "a") for i in range(500)]
    rows += [(i, [0.5] * 6, i % 3, None, None) for i in range(500, 700)]  # many equal vectors
    rows += [(700, None, 1, None, None), (750, [0.1, None], 1, None, None), (800, [float("nan")] * 6, 1, None, None), (850, [float("inf")] * 6, 2, None, None)]
    return [*rows, (900, [0.1] * 6, None, None, None), (None, [0.1] * 6, 1, None, None), (950, [], 2, None, None), (1000, [1.0, -2.0], 3, None, None), *rows[:60], (50, [0.0] * 6, 9, None, None)]


def test_negatives_match_brute_force(spark):
    rows = invented_vectors()
    expected = mined_by_force(rows, lambda i: i % 50 == 0)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block_values in (40, 1 << 22):
        found = hard_negatives(table, F.col("vec_id") % 50 == 0, block_values=block_values).collect()
        assert sorted(tuple(r) for r in found) == expected and expected


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1, None, None), (1, [1.0], 1, None, None)], SCHEMA)
    assert hard_negatives(table, F.lit(True)).collect() == [] == hard_negatives(table.limit(0), F.lit(True)).collect()
    with pytest.raises(ValueError):
        hard_negatives(spark.createDataFrame([(0, [1e9], 1, None, None)], SCHEMA), F.lit(True))
