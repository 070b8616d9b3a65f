"""Operator cases built from small hand-made rows, including odd ones."""

from __future__ import annotations

import random

import pytest
from cinesim.operators import catalog, ranking, similarity, vectors
from cinesim.operators.partitioning import dense_positions, hot_keys, salted_join

TITLES = ["Alpha", "Beta", "Gamma", "Delta", "Echo", "Empty", "Gamma", "Lone"]
COUNTS = [
    {"space": 1, "war": 1}, {"space": 1, "war": 1}, {"space": 2, "robot": 1}, {"war": 1, "love": 1},
    {"love": 3}, {}, {"robot": 1}, {"ocean": 1},
]
VOCAB = sorted({t for c in COUNTS for t in c})
EXPECT_FIRST = {0: [1, 2, 3, 4, 5], 1: [1, 2, 3, 4, 5], 2: [0, 1, 6, 3, 4], 3: [4, 0, 1, 2, 5],
                4: [3, 0, 1, 2, 5], 5: [1, 2, 3, 4, 5], 6: [2, 0, 1, 3, 4], 7: [0, 1, 2, 3, 4]}
EXPECT_SELF = {**EXPECT_FIRST, 1: [0, 2, 3, 4, 5], 5: [0, 1, 2, 3, 4]}


@pytest.fixture(scope="module")
def fixture_tables(spark):
    items = spark.createDataFrame([(i, 100 + i, t) for i, t in enumerate(TITLES)], "pos bigint, id bigint, title string")
    rows = [(i, VOCAB.index(t), n) for i, c in enumerate(COUNTS) for t, n in c.items()]
    postings = spark.createDataFrame(rows, "pos bigint, term_id int, n bigint")
    return items, postings


def _lists(ranked):
    out = {}
    for r in ranked.collect():
        out.setdefault(r["seed_pos"], {})[r["rank"]] = r["dst_pos"]
    return {s: [v[k] for k in sorted(v)] for s, v in out.items()}


@pytest.mark.parametrize("block", [3, 8, 1024])
@pytest.mark.parametrize("skip,expected", [("first", EXPECT_FIRST), ("self", EXPECT_SELF)])
def test_tiled_ranking_fixture(fixture_tables, block, skip, expected):
    _, postings = fixture_tables
    cands = similarity.tiled_candidates(postings, 8, 6, block)
    top = similarity.top_per_seed(cands, 8, 6)
    assert _lists(ranking.ranks_from_top(top, 5, skip)) == expected


@pytest.mark.parametrize("skip,expected", [("first", EXPECT_FIRST), ("self", EXPECT_SELF)])
def test_seeded_ranking_fixture(fixture_tables, skip, expected):
    items, postings = fixture_tables
    for seed in range(8):
        scores = similarity.seeded_scores(items, postings, seed)
        got = [r["pos"] for r in ranking.rank_one_seed(scores, seed, 5, skip).orderBy("rank").collect()]
        assert got == expected[seed]


def test_plans_agree_on_scores(fixture_tables):
    _, postings = fixture_tables
    tiled = {(r[0], r[1]): r[2] for r in similarity.tiled_pair_scores(postings, 8, 3).collect()}
    joined = {(r[0], r[1]): r[2] for r in similarity.self_join_scores(postings).collect()}
    assert tiled == joined
    assert abs(tiled[(0, 2)] - 0.632456) < 1e-6 and tiled[(0, 1)] == 1.0
    assert abs(tiled[(3, 4)] - 0.707107) < 1e-6 and abs(tiled[(2, 6)] - 0.447214) < 1e-6
    assert (5, 5) not in tiled and tiled[(7, 7)] == 1.0
    assert all(tiled[(a, b)] == tiled[(b, a)] for a, b in tiled)


def test_title_lookup_picks_first(fixture_tables):
    items, _ = fixture_tables
    assert ranking.seed_for_title(items, "Gamma") == 2
    assert ranking.seed_for_title(items, "gamma") is None
    rows = ranking.first_position_by_title(items).where("title = 'Gamma'").collect()
    assert [(r["pos"], r["id"]) for r in rows] == [(2, 102)]


@pytest.mark.parametrize("n,expected_rows", [(3, 2), (1, 0)])
def test_short_catalogs(spark, n, expected_rows):
    postings = spark.createDataFrame([(i, 0, 1) for i in range(n)], "pos bigint, term_id int, n bigint")
    top = similarity.top_per_seed(similarity.tiled_candidates(postings, n, 6, 2), n, 6)
    ranked = ranking.ranks_from_top(top, 5, "first")
    counts = {r[0]: r[1] for r in ranked.groupBy("seed_pos").count().collect()}
    assert all(counts.get(s, 0) == expected_rows for s in range(n))


def test_natural_join_multiplies_and_matches_nulls(spark):
    movies = spark.createDataFrame(
        [(1, "T", "o", "[]", "[]"), (1, "T", "o", "[]", "[]"), (2, None, "o", "[]", "[]"), (3, "U", "o", "[]", "[]")],
        "id bigint, title string, overview string, genres string, keywords string",
    )
    credits = spark.createDataFrame(
        [(10, "T", "[]", "[]"), (11, "T", "[]", "[]"), (12, None, "[]", "[]"), (13, "u", "[]", "[]")],
        "movie_id bigint, title string, cast string, crew string",
    )
    rows = catalog.natural_join_rows(movies, credits).collect()
    assert sorted((r["id"], r["movie_id"]) for r in rows) == [(1, 10), (1, 10), (1, 11), (1, 11), (2, 12)]
    cleaned = catalog.expand_copies(catalog.cleaned_join(movies, credits)).collect()
    assert sorted((r["id"], r["movie_id"]) for r in cleaned) == [(1, 10), (1, 10), (1, 11), (1, 11)]
    with pytest.raises(ValueError):
        catalog.shared_columns(movies.drop("title"), credits.drop("title"))


def test_duplicate_count_counts_null_rows(spark):
    df = spark.createDataFrame([(1, None)] * 2 + [(1, "x")] * 3 + [(2, "y")], "a bigint, b string")
    assert catalog.duplicate_count(df, ["a", "b"]).first()[0] == 3


def test_null_counts(spark):
    df = spark.createDataFrame([(None, "[]"), ("", None), (" ", "x")], "a string, b string")
    got = {r[0]: r[1] for r in catalog.null_counts(df, ["a", "b"]).collect()}
    assert got == {"a": 1, "b": 1}


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_dense_positions_with_copies(spark, buckets):
    rnd = random.Random(buckets)
    keys = sorted({(rnd.randrange(50), rnd.randrange(5)) for _ in range(120)})
    rows = [(a, b, rnd.choice([1, 1, 1, 2, 7])) for a, b in keys]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "id bigint, movie_id bigint, copies bigint").repartition(4)
    got = dense_positions(df, ["id", "movie_id"], copies_col="copies", n_buckets=buckets).collect()
    want, pos = [], 0
    for a, b, c in sorted(rows):
        for _ in range(c):
            want.append((pos, a, b))
            pos += 1
    assert sorted((r["pos"], r["id"], r["movie_id"]) for r in got) == want


def test_salted_join_spreads_hot_key_and_keeps_rows(spark):
    big = spark.createDataFrame([(i, "hot" if i % 2 == 0 else f"k{i % 7}") for i in range(4000)], "rid bigint, key string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("zz", 4)], "key string, v int")
    cols = ["rid", "key", "v"]
    got = salted_join(big, small, ["key"], "inner", spread_by=["rid"], rows_per_task=300).select(*cols).collect()
    plain = big.join(small, "key").select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain))
    left = salted_join(big, small, ["key"], "left", spread_by=["rid"], rows_per_task=300)
    assert [tuple(r) for r in hot_keys(big, ["key"], 300).collect()] == [("hot", 7)]
    assert left.count() == big.join(small, "key", "left").count()


def test_stop_terms_are_removed_and_repeats_kept(spark):
    items = spark.createDataFrame([(0, "thi wa the robot robot the"), (1, "the the")], "pos long, tags string")
    stop = spark.createDataFrame([("the",), ("this",), ("was",), (None,)], "term string")
    assert dict(map(tuple, vectors.filtered_terms(items, stop).collect())) == {0: ["thi", "wa", "robot", "robot"], 1: []}
    assert sorted(map(tuple, vectors.term_counts(items, stop).collect())) == [(0, "robot", 2), (0, "thi", 1), (0, "wa", 1)]
