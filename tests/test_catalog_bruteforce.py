"""Catalog, vector and similarity-report jobs against direct Python computations."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinesim.plans import catalog_jobs, vector_jobs
from cinesim.plans.build import CatalogBuild
from tests.bruteforce import SEVEN, TERM_RE, Model, joined_rows
from tests.conftest import data_dir

SCALE = "odd"


@pytest.fixture(scope="module")
def model():
    return Model(data_dir(SCALE))


@pytest.fixture(scope="module")
def base():
    return data_dir(SCALE)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_natural_join_and_cleaning(spark, base, model):
    joined = joined_rows(model.movies, model.credits)
    def key(r):
        return tuple(repr(r[c]) for c in sorted(r))

    assert sorted(map(key, rows_of(catalog_jobs.natural_join_titles(spark, base)))) == sorted(map(key, joined))
    cleaned = [{c: r[c] for c in SEVEN} for r in joined if all(r[c] is not None for c in SEVEN)]
    assert sorted(map(key, rows_of(catalog_jobs.drop_null_rows(spark, base)))) == sorted(map(key, cleaned))
    nulls = {r["column_name"]: r["nulls"] for r in rows_of(catalog_jobs.null_counts(spark, base))}
    assert nulls == {c: sum(r[c] is None for r in joined) for c in SEVEN}
    dups = catalog_jobs.duplicate_count(spark, base).first()["duplicates"]
    assert dups == len(cleaned) - len({tuple(r[c] for c in SEVEN) for r in cleaned})
    pos = rows_of(catalog_jobs.row_positions(spark, base))
    assert sorted((r["pos"], r["id"], r["movie_id"], r["title"]) for r in pos) == [
        (i, r["id"], r["movie_id"], r["title"]) for i, r in enumerate(model.rows)
    ]


def test_head_rows(spark, base, model):
    joined = joined_rows(model.movies, model.credits)
    order = ["id", "movie_id", "title", "overview", "genres", "keywords", "cast", "crew"]
    joined.sort(key=lambda r: tuple((r[c] is not None, r[c] if r[c] is not None else "") for c in order))
    got = sorted(rows_of(catalog_jobs.head_rows(spark, base)), key=lambda r: r["row_number"])
    assert [r["row_number"] for r in got] == [1, 2, 3, 4, 5]
    assert [tuple(r[c] for c in order) for r in got] == [tuple(r[c] for c in order) for r in joined[:5]]


def test_profile_unmatched_collisions(spark, base, model):
    prof = {(r["source"], r["column_name"]): r for r in rows_of(catalog_jobs.raw_table_profile(spark, base))}
    for source, table in (("movies", model.movies), ("credits", model.credits)):
        distinct = len({tuple(sorted((k, repr(v)) for k, v in r.items())) for r in table})
        for c in table[0]:
            p = prof[(source, c)]
            assert (p["rows"], p["nulls"], p["repeated_rows"]) == (len(table), sum(r[c] is None for r in table), len(table) - distinct)
    m_titles = {r["title"] for r in model.movies}
    c_titles = {r["title"] for r in model.credits}
    want = {("movies", r["id"], r["title"]) for r in model.movies if r["title"] not in c_titles}
    want |= {("credits", r["movie_id"], r["title"]) for r in model.credits if r["title"] not in m_titles}
    got = {(r["side"], r["row_id"], r["title"]) for r in rows_of(catalog_jobs.unmatched_catalog_rows(spark, base))}
    assert got == want
    ids = defaultdict(set)
    for r in model.movies:
        if r["title"] is not None:
            ids[r["title"]].add(r["id"])
    got = {r["title"]: (r["n_ids"], r["ids"]) for r in rows_of(catalog_jobs.title_collisions(spark, base))}
    assert got == {t: (len(s), sorted(s)) for t, s in ids.items() if len(s) >= 2}


def _names(cell):
    return None if cell is None else [e["name"] for e in json.loads(cell)]


def test_extractions(spark, base, model):
    films = {r["id"]: r for r in model.movies}
    got = {r["id"]: (r["genre_names"], r["keyword_names"]) for r in rows_of(catalog_jobs.genre_keyword_names(spark, base))}
    assert got == {i: (_names(r["genres"]), _names(r["keywords"])) for i, r in films.items()}
    for col, job, out in (("genres", catalog_jobs.genre_counts, "genre"), ("keywords", catalog_jobs.keyword_counts, "keyword")):
        c = Counter()
        for r in films.values():
            for name in set(_names(r[col]) or []):
                c[name] += 1
        assert {r[out]: r["films"] for r in rows_of(job(spark, base))} == dict(c)
    words = {r["id"]: r["words"] for r in rows_of(catalog_jobs.overview_words(spark, base))}
    assert words == {i: None if r["overview"] is None else r["overview"].split() for i, r in films.items()}
    credits = {r["movie_id"]: r for r in model.credits}
    cast = {r["movie_id"]: r["cast_names"] for r in rows_of(catalog_jobs.top_billed_cast(spark, base))}
    assert cast == {i: None if r["cast"] is None else _names(r["cast"])[:3] for i, r in credits.items()}
    directors = {r["movie_id"]: r["director_names"] for r in rows_of(catalog_jobs.director_names(spark, base))}
    want_d = {i: None if r["crew"] is None else [e["name"] for e in json.loads(r["crew"]) if e["job"] == "Director"]
              for i, r in credits.items()}
    assert directors == want_d
    anomalies = {r["movie_id"]: r["directors"] for r in rows_of(catalog_jobs.director_count_anomalies(spark, base))}
    assert anomalies == {i: len(d) for i, d in want_d.items() if d is not None and len(d) != 1}


def test_people_counts(spark, base, model):
    credits = {r["movie_id"]: r for r in model.credits}
    films, names = defaultdict(set), {}
    for i, r in credits.items():
        for e in json.loads(r["crew"] or "[]"):
            if e["job"] == "Director":
                films[e["id"]].add(i)
                names[e["id"]] = e["name"]
    got = {r["person_id"]: (r["name"], r["films"]) for r in rows_of(catalog_jobs.director_film_counts(spark, base))}
    assert got == {p: (names[p], len(s)) for p, s in films.items()}
    films, top, names = defaultdict(set), defaultdict(set), {}
    for i, r in credits.items():
        for k, e in enumerate(json.loads(r["cast"] or "[]")):
            films[e["id"]].add(i)
            names[e["id"]] = e["name"]
            if k < 3:
                top[e["id"]].add(i)
    got = {r["person_id"]: (r["name"], r["films"], r["top_billed"]) for r in rows_of(catalog_jobs.cast_appearance_counts(spark, base))}
    assert got == {p: (names[p], len(s), len(top[p])) for p, s in films.items()}
    assert catalog_jobs.validate_nested_cells(spark, base).count() == 0


def test_item_reports(spark, base, model):
    titles = {r["pos"]: r["title"] for r in rows_of(catalog_jobs.list_titles(spark, base))}
    assert titles == {i: r["title"] for i, r in enumerate(model.rows)}
    row = rows_of(catalog_jobs.row_at_position(spark, base))
    assert row == [{"pos": 0, "id": model.rows[0]["id"], "title": model.rows[0]["title"], "tags": model.tags[0]}]
    assert catalog_jobs.row_at_position(spark, base, p=model.n).count() == 0
    per = defaultdict(list)
    for i, r in enumerate(model.rows):
        per[r["title"]].append((i, r["id"]))
    got = {r["title"]: (r["n_items"], r["first_pos"], r["n_ids"]) for r in rows_of(catalog_jobs.items_per_title(spark, base))}
    assert got == {t: (len(v), v[0][0], len({i for _, i in v})) for t, v in per.items() if len(v) >= 2}


def test_terms_and_vocabulary(spark, base, model):
    tok = {r["pos"]: r["terms"] for r in rows_of(vector_jobs.tokenize_terms(spark, base))}
    assert tok == {i: TERM_RE.findall(t.lower()) for i, t in enumerate(model.tags)}
    kept = {r["pos"]: r["terms"] for r in rows_of(vector_jobs.remove_stop_words(spark, base))}
    assert kept == dict(enumerate(model.terms))
    counts = {(r["pos"], r["term"]): r["n"] for r in rows_of(vector_jobs.term_counts(spark, base))}
    assert counts == {(i, t): n for i, c in enumerate(model.counts) for t, n in c.items()}
    vocab = [(r["term_id"], r["term"], r["corpus_count"]) for r in rows_of(vector_jobs.top_vocabulary(spark, base))]
    assert sorted(vocab) == [(i, t, model.corpus[t]) for i, t in enumerate(model.vocab)]
    ties = {r["term"]: (r["corpus_count"], r["kept"]) for r in rows_of(vector_jobs.vocabulary_cut_ties(spark, base))}
    if len(model.corpus) > len(model.vocab):
        c = min(model.corpus[t] for t in model.vocab)
        assert ties == {t: (n, t in set(model.vocab)) for t, n in model.corpus.items() if n == c}
    else:
        assert ties == {}
    tdf = {r["term_id"]: (r["term"], r["items"], r["corpus_count"]) for r in rows_of(vector_jobs.term_document_frequency(spark, base))}
    assert tdf == {i: (t, int((model.x[:, i] > 0).sum()), model.corpus[t]) for i, t in enumerate(model.vocab)}
    post = {(r["pos"], r["term_id"]): r["n"] for r in rows_of(vector_jobs.build_count_vectors(spark, base))}
    assert post == {(i, j): int(model.x[i, j]) for i, j in zip(*np.nonzero(model.x))}
    empty = {r["pos"] for r in rows_of(vector_jobs.empty_items(spark, base))}
    assert empty == {i for i in range(model.n) if not model.x[i].any()}


def test_stem_tokens(spark, base, model):
    from cinesim.functions.porter import stem

    tokens = {t for doc in model.unstemmed for t in doc.split()}
    got = {r["token"]: r["stem"] for r in rows_of(vector_jobs.stem_tokens(spark, base))}
    assert got == {t: stem(t) for t in tokens}


def test_build_join_report(spark, base, model):
    build = CatalogBuild.from_exports(spark, base)
    report = {r["measure"]: r["value"] for r in build.join_report.collect()}
    joined = joined_rows(model.movies, model.credits)
    cleaned = [tuple(r[c] for c in SEVEN) for r in joined if all(r[c] is not None for c in SEVEN)]
    assert report == {**{f"nulls:{c}": sum(r[c] is None for r in joined) for c in SEVEN},
                      "repeated_rows": len(cleaned) - len(set(cleaned))}
