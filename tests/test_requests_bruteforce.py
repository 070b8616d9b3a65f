"""Lookup-log jobs against direct Python computations over whole sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cinesim.plans import request_jobs
from tests.bruteforce import Model, load
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    base = data_dir(request.param)
    model = Model(base)
    log = {}
    for r in load(base, "title_requests"):
        log.setdefault(r["request_id"], r)
    return base, model, list(log.values()), load(base, "title_requests")


def _utc(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo is not None else ts


def test_dedupe(spark, case):
    base, _, log, _ = case
    got = sorted(r["request_id"] for r in request_jobs.dedupe_title_requests(spark, base).collect())
    assert got == sorted(r["request_id"] for r in log)


def test_lookup_and_unresolved(spark, case):
    base, model, log, raw = case
    titles = {r["title"] for r in raw if r["title"] is not None}
    got = {r["title"]: (r["pos"], r["id"]) for r in request_jobs.lookup_titles(spark, base).collect()}
    want = {}
    for t in titles:
        p = model.first_pos(t)
        want[t] = (p, None if p is None else model.rows[p]["id"])
    assert got == want
    item_titles = {r["title"] for r in model.rows}
    folded = {t.strip().lower() for t in item_titles}
    bad = {r["request_id"]: r for r in request_jobs.unresolved_title_requests(spark, base).collect()}
    want_bad = {}
    for r in log:
        if r["title"] is None:
            want_bad[r["request_id"]] = ("null", None)
        elif r["title"] not in item_titles:
            want_bad[r["request_id"]] = ("unknown", r["title"].strip().lower() in folded)
    assert {k: (v["reason"], v["folded_match"]) for k, v in bad.items()} == want_bad


def test_counts_by_title(spark, case):
    base, model, log, _ = case
    item_titles = {r["title"] for r in model.rows}
    per = defaultdict(lambda: [0, set()])
    for r in log:
        if r["title"] is not None:
            per[r["title"]][0] += 1
            per[r["title"]][1].add(r["session_id"])
    want = {t: (n, len(s), t in item_titles) for t, (n, s) in per.items()}
    got = {r["title"]: (r["requests"], r["sessions"], r["resolved"]) for r in request_jobs.request_counts_by_title(spark, base).collect()}
    assert got == want


def test_hourly_top(spark, case):
    base, _, log, _ = case
    per = defaultdict(Counter)
    for r in log:
        if r["title"] is not None:
            h = _utc(r["requested_at"]).replace(minute=0, second=0, microsecond=0)
            per[h][r["title"]] += 1
    want = {}
    for h, c in per.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3], start=1):
            want[(h, i)] = (t, n)
    got = {(_utc(r["hour_start"]), r["rank"]): (r["title"], r["requests"]) for r in request_jobs.hourly_top_titles(spark, base).collect()}
    assert got == want


def test_session_bursts(spark, case):
    base, _, log, _ = case
    by_session = defaultdict(list)
    for r in log:
        by_session[r["session_id"]].append(r)
    want = {}
    gap = timedelta(minutes=30)
    for s, rows in by_session.items():
        rows.sort(key=lambda r: (r["requested_at"], r["request_id"]))
        burst = [rows[0]]
        for prev, cur in zip(rows, rows[1:]):
            if cur["requested_at"] - prev["requested_at"] >= gap:
                want[(s, _utc(burst[0]["requested_at"]))] = (
                    _utc(burst[-1]["requested_at"]) + gap, len(burst), len({b["title"] for b in burst} - {None}))
                burst = []
            burst.append(cur)
        want[(s, _utc(burst[0]["requested_at"]))] = (
            _utc(burst[-1]["requested_at"]) + gap, len(burst), len({b["title"] for b in burst} - {None}))
    got = {(r["session_id"], _utc(r["burst_start"])): (_utc(r["burst_end"]), r["requests"], r["titles"])
           for r in request_jobs.session_request_windows(spark, base).collect()}
    assert got == want


def test_late_requests(spark, case):
    base, _, log, _ = case
    rows = sorted(log, key=lambda r: r["received_at"])
    want, front, i = {}, None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j]["received_at"] == rows[i]["received_at"]:
            j += 1
        for r in rows[i:j]:
            if front is not None and front - r["requested_at"] > timedelta(hours=2):
                want[r["request_id"]] = (_utc(front), int((front - r["requested_at"]).total_seconds() // 1))
        for r in rows[i:j]:
            front = r["requested_at"] if front is None else max(front, r["requested_at"])
        i = j
    got = {r["request_id"]: (_utc(r["front"]), r["lag_seconds"]) for r in request_jobs.late_request_report(spark, base).collect()}
    assert got == want


def test_answers_and_impressions(spark, case):
    base, model, log, _ = case
    want = {}
    for r in log:
        seed = model.first_pos(r["title"]) if r["title"] is not None else None
        if seed is None:
            continue
        for rank, j in enumerate(model.recommend(seed, half=True), start=1):
            want[(r["request_id"], rank)] = j
    rows = request_jobs.answer_title_requests(spark, base).collect()
    got = {(r["request_id"], r["rank"]): r["pos"] for r in rows}
    assert got == want
    assert all(r["title"] == model.rows[r["pos"]]["title"] for r in rows)
    imp = Counter(want.values())
    first = Counter(j for (_, rank), j in want.items() if rank == 1)
    got_imp = {r["pos"]: (r["impressions"], r["requests_at_rank1"]) for r in request_jobs.recommended_item_impressions(spark, base).collect()}
    assert got_imp == {p: (n, first.get(p, 0)) for p, n in imp.items()}


def test_approximate_counts(spark, case):
    base, _, _, raw = case
    per = defaultdict(set)
    for r in raw:
        if r["title"] is not None:
            per[r["client"]].add(r["title"])
    got = {r["client"]: r["distinct_titles"] for r in request_jobs.approx_distinct_requested_titles(spark, base).collect()}
    assert got.keys() == per.keys()
    for c, s in per.items():
        if len(s) < 1000:
            assert got[c] == len(s)
        else:
            assert abs(got[c] - len(s)) <= 0.05 * len(s)
    counts = Counter(r["title"] for r in raw if r["title"] is not None)
    n = sum(counts.values())
    hh = {r["title"]: r["requests"] for r in request_jobs.approx_heavy_hitter_titles(spark, base).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= hh.keys()
    assert all(counts[t] >= 0.005 * n and abs(hh[t] - counts[t]) <= 0.005 * n for t in hh)


def test_session_bursts_across_chunk_edges(spark):
    from datetime import datetime

    from cinesim.operators.requests import session_bursts

    # Made-up lookups: gaps around hour edges, an exact 30-minute gap, and a chain over three hours.
    t = datetime(2026, 3, 1, 0, 0, 0)
    rows = [
        (1, 1, t.replace(hour=0, minute=50), "a"), (2, 1, t.replace(hour=1, minute=10), "b"),
        (3, 1, t.replace(hour=1, minute=40), "a"), (4, 1, t.replace(hour=2, minute=39), "c"),
        (5, 1, t.replace(hour=3, minute=9, second=0, microsecond=1), None), (6, 2, t.replace(hour=5), "x"),
        (7, 2, t.replace(hour=5), "x"),
        (8, 3, t.replace(hour=5, minute=55), "p"), (9, 3, t.replace(hour=6, minute=10), "q"),
        (10, 3, t.replace(hour=6, minute=35), "p"), (11, 3, t.replace(hour=6, minute=59), "r"),
        (12, 3, t.replace(hour=7, minute=20), "s"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, session_id bigint, requested_at timestamp, title string")
    got = sorted((r["session_id"], r["burst_start"], r["burst_end"], r["requests"], r["titles"]) for r in session_bursts(df, 30, 60).collect())
    m30 = timedelta(minutes=30)
    h = t.replace
    assert got == [
        (1, h(hour=0, minute=50), h(hour=1, minute=10) + m30, 2, 2),
        (1, h(hour=1, minute=40), h(hour=1, minute=40) + m30, 1, 1),
        (1, h(hour=2, minute=39), h(hour=2, minute=39) + m30, 1, 1),
        (1, h(hour=3, minute=9, microsecond=1), h(hour=3, minute=9, microsecond=1) + m30, 1, 0),
        (2, h(hour=5), h(hour=5) + m30, 2, 1),
        (3, h(hour=5, minute=55), h(hour=7, minute=20) + m30, 5, 4),
    ]


def test_client_resolution_rates(spark, case):
    base, model, log, _ = case
    titles = {r["title"] for r in model.rows}
    folded = {t.strip().lower() for t in titles}
    want = {}
    for r in log:
        c = want.setdefault(r["client"], [0, 0, 0, 0])
        c[0] += 1
        if r["title"] is None:
            c[2] += 1
        elif r["title"] in titles:
            c[1] += 1
        elif r["title"].strip().lower() in folded:
            c[3] += 1
    got = {r["client"]: [r["requests"], r["resolved"], r["null_titles"], r["near_misses"]]
           for r in request_jobs.client_resolution_rates(spark, base).collect()}
    assert got == want
