"""Account, version and neighbour reports against direct Python computations over whole sample tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from cinesim.plans import  request_jobs
from tests.bruteforce import Model, load
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def utc(ts):
    return ts.replace(tzinfo=None)


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    base = data_dir(request.param)
    log = {r["request_id"]: r | {"requested_at": utc(r["requested_at"])} for r in load(base, "title_requests")}
    sessions = {r["session_id"]: r["account_id"] for r in load(base, "session_accounts") if r["account_id"] is not None}
    return base, Model(base), list(log.values()), sessions


def best_by_force(model, log, sessions):
    known, first = defaultdict(set), {}
    for i, row in enumerate(model.rows):
        first.setdefault(row["title"], i)
    for r in log:
        if r["title"] is not None and r["session_id"] in sessions:
            known[sessions[r["session_id"]]].add(r["title"])
    for account, titles in known.items():
        seeds = sorted(first[t] for t in titles if t in first)
        if seeds:
            best = model.scores[seeds].max(axis=0)
            order = [j for j in np.lexsort((np.arange(model.n), -best)).tolist() if model.rows[j]["title"] not in titles]
            for rank, j in enumerate(order[:5], 1):
                row = model.rows[j]
                yield account, rank, j, row["id"], row["title"], round(best[j], 12), seeds[int(model.scores[seeds, j].argmax())]


def rounded(rows):
    return sorted((r.account_id, r["rank"], r.pos, r.id, r.title, round(r.score, 12), r.seed_pos) for r in rows)


def test_follow_through(spark, case):
    base, model, log, _ = case
    first, times = {}, defaultdict(list)
    for i, row in enumerate(model.rows):
        first.setdefault(row["title"], i)
    for r in log:
        times[r["session_id"], r["title"]].append(r["requested_at"])
    shown, followed = Counter(), Counter()
    lists = {t: model.recommend(i, half=True) for t, i in first.items()}
    for r in log:
        for rank, pos in enumerate(lists.get(r["title"], []), 1):
            shown[rank] += 1
            followed[rank] += any(t > r["requested_at"] for t in times[r["session_id"], model.rows[pos]["title"]])
    found = request_jobs.recommendation_follow_through(spark, base).collect()
    assert {(r["rank"], r.shown, r.followed) for r in found} == {(k, n, followed[k]) for k, n in shown.items()}


def catalog_by_force(versions, moment):
    newest = {}
    for v in versions:
        if v["served_from"] <= moment:
            newest[v["id"]] = max(newest.get(v["id"], v["served_from"]), v["served_from"])
    return [v for v in versions if newest.get(v["id"]) == v["served_from"]]


def lists_by_force(model):
    found = {}
    for i, row in enumerate(model.rows):
        if row["id"] not in found:
            found[row["id"]] = [model.rows[j]["id"] for j in model.recommend(i)]
    return found
