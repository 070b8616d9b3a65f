"""Session, spelling, browsing, withdrawal and page jobs against direct Python computations over whole sample tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest

from cinesim.operators import sessions, spelling
from cinesim.plans import  request_jobs
from cinesim.sources.store import new_run_dir
from tests.bruteforce import Model, load
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    base = data_dir(request.param)
    return base, Model(base), list({r["request_id"]: r for r in load(base, "title_requests")}.values())


def together_by_force(visits, k=5):
    own = defaultdict(set)
    for session, title in visits:
        own[title].add(session)
    for title, mine in own.items():
        near = [(-(n * n / len(own[o])), o, n) for o in own if o != title and (n := len(mine & own[o]))]
        for rank, (_, other, n) in enumerate(sorted(near)[:k], 1):
            yield title, rank, other, n, round(n / sqrt(len(mine) * len(own[other])), 12)


def found_together(rows):
    return sorted((r.title, r["rank"], r.other_title, r.sessions, round(r.score, 12)) for r in rows)


def test_titles_of_the_same_sessions(spark, case):
    base, model, log = case
    titles = {r["title"] for r in model.rows}
    expected = sorted(together_by_force({(r["session_id"], r["title"]) for r in log if r["title"] in titles}))
    assert found_together(request_jobs.titles_looked_up_together(spark, base).collect()) == expected and expected


@pytest.mark.parametrize("long_session", [0, 3, 12])
def test_long_sessions_change_nothing(spark, long_session):
    rng = random.Random(long_session)
    visits = {(s, f"t{rng.randrange(40):02d}") for s in range(25) for _ in range(rng.choice([1, 4, 30]))} | {(99, f"t{i:02d}") for i in range(60)}
    table = spark.createDataFrame(sorted(visits), "session_id long, title string")
    found = sessions.looked_up_together(table, new_run_dir(spark, "sessions"), long_session=long_session)
    assert found_together(found.collect()) == sorted(together_by_force(visits))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def suggested_by_force(sent, titles, most):
    for title in sent - titles - {None}:
        near = {t: edits(title.strip().lower(), t.strip().lower()) for t in titles}
        least = min(near.values(), default=most + 1)
        yield from ((title, t, n) for t, n in near.items() if n == least <= most)


def test_suggested_titles(spark, case):
    base, model, log = case
    expected = set(suggested_by_force({r["title"] for r in log}, {r["title"] for r in model.rows}, 2))
    assert {tuple(r) for r in request_jobs.suggest_titles(spark, base).collect()} == expected


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_spelling_of_short_and_accented_titles(spark, most):
    rng = random.Random(most)
    words = lambda n: {"".join(rng.choice("abé𝄞 ") for _ in range(rng.randrange(9))) for _ in range(n)}
    sent, titles = words(120), words(60)
    tables = [spark.createDataFrame([(t,) for t in sorted(x)] + [(None,)], "title string") for x in (sent, titles)]
    found = spelling.nearest_titles(*tables, new_run_dir(spark, "spelling"), most).collect()
    assert sorted(tuple(r) for r in found) == sorted(suggested_by_force(sent, titles, most))


def shares_by_force(n, starts, links, go_on):
    move = np.zeros((n, n))
    for seed, to in links.items():
        for dst in to:
            move[dst, seed] += go_on / len(to)
    visits = np.linalg.solve(np.eye(n) - move, np.asarray(starts, float))
    return visits / (visits.sum() or 1)


def lists_without(model, gone):
    rest = [i for i, r in enumerate(model.rows) if r["id"] not in gone]
    for seed in rest:
        for rank, dst in enumerate([j for j in model.ranked(seed) if model.rows[j]["id"] not in gone][1:6], 1):
            yield seed, rank, dst, model.rows[dst]["id"], model.rows[dst]["title"], round(model.scores[seed, dst], 12)


def lists_found(neighbours):
    return sorted((r.seed_pos, r["rank"], r.dst_pos, r.id, r.title, round(r.score, 12)) for r in neighbours.collect())
