"""The Spark build against a direct single-process model, on whole sample tables."""

from __future__ import annotations

import numpy as np
import pytest

from cinesim.plans.build import CatalogBuild, unstemmed_items
from tests.bruteforce import Model
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    base = data_dir(request.param)
    build = CatalogBuild.from_exports(spark, base, block=128)
    return base, build, Model(base)


def test_items(case):
    _, build, model = case
    rows = build.items.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(model.n))
    assert [(r["id"], r["movie_id"], r["title"]) for r in rows] == [
        (m["id"], m["movie_id"], m["title"]) for m in model.rows
    ]
    assert [r["tags"] for r in rows] == model.tags


def test_unstemmed(case):
    _, build, model = case
    rows = unstemmed_items(build).orderBy("pos").collect()
    assert [r["tags"] for r in rows] == model.unstemmed


def test_vocabulary_and_postings(case):
    _, build, model = case
    vocab = build.vocabulary.orderBy("term_id").collect()
    assert [r["term"] for r in vocab] == model.vocab
    assert [r["corpus_count"] for r in vocab] == [model.corpus[t] for t in model.vocab]
    got = {(r["pos"], r["term_id"]): r["n"] for r in build.postings.collect()}
    want = {(i, j): int(model.x[i, j]) for i, j in zip(*np.nonzero(model.x))}
    assert got == want
    counts = {(r["pos"], r["term"]): r["n"] for r in build.term_counts.collect()}
    assert counts == {(i, t): k for i, c in enumerate(model.counts) for t, k in c.items()}


def test_similarity_table(case):
    _, build, model = case
    got = {(r["src"], r["dst"]): r["score"] for r in build.similarity.collect()}
    i, j = np.nonzero(model.scores > 0)
    want = {(a, b): model.scores[a, b] for a, b in zip(i.tolist(), j.tolist())}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


@pytest.mark.parametrize("skip", ["first", "self"])
def test_neighbours_full(case, skip):
    _, build, model = case
    rows = build.neighbours(skip).collect()
    got = {}
    for r in rows:
        got.setdefault(r["seed_pos"], {})[r["rank"]] = r["dst_pos"]
    assert sorted(got) == list(range(model.n))
    for seed in range(model.n):
        want = model.recommend(seed, skip=skip)
        assert [got[seed][k] for k in sorted(got[seed])] == want, seed


def test_neighbours_half_and_stored(case):
    _, build, model = case
    build.similarity
    for table in (build.neighbours("first", half=True), build.stored_neighbours("first")):
        got = {}
        for r in table.collect():
            got.setdefault(r["seed_pos"], {})[r["rank"]] = r["dst_pos"]
        for seed in range(model.n):
            assert [got[seed][k] for k in sorted(got[seed])] == model.recommend(seed, half=True), seed
