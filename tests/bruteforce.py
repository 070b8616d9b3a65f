"""A direct, single-process model of the item pipeline, used to check the Spark jobs.

It follows the definitions literally with plain Python, json and NumPy on the
whole (small) tables: join by title, drop nulls, number rows, build and stem
tag documents, count terms, cut the vocabulary, score every pair with a dense
matrix and rank each seed with a stable sort.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from cinesim.functions.porter import stem

TERM_RE = re.compile(r"(?u)\b\w\w+\b")


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def joined_rows(movies: list[dict], credits: list[dict]) -> list[dict]:
    by_title = defaultdict(list)
    for c in credits:
        by_title[c["title"]].append(c)
    out = []
    for m in movies:
        for c in by_title.get(m["title"], []):
            out.append(
                {
                    "id": m["id"], "movie_id": c["movie_id"], "title": m["title"], "overview": m["overview"],
                    "genres": m["genres"], "keywords": m["keywords"], "cast": c["cast"], "crew": c["crew"],
                }
            )
    return out


SEVEN = ["genres", "id", "keywords", "title", "overview", "cast", "crew"]


def cleaned(rows: list[dict]) -> list[dict]:
    kept = [r for r in rows if all(r[c] is not None for c in SEVEN)]
    return sorted(kept, key=lambda r: (r["id"], r["movie_id"]))


def unstemmed_tags(r: dict) -> str:
    genres = [g["name"] for g in json.loads(r["genres"])]
    keywords = [k["name"] for k in json.loads(r["keywords"])]
    cast = [c["name"] for c in json.loads(r["cast"])][:3]
    directors = [c["name"] for c in json.loads(r["crew"]) if c["job"] == "Director"]

    def squash(xs):
        return [x.replace(" ", "") for x in xs]

    tokens = squash(genres) + squash(keywords) + r["overview"].split() + squash(cast) + squash(directors)
    return " ".join(tokens).lower()


def stemmed(text: str) -> str:
    return " ".join(stem(t) for t in text.split())


class Model:
    def __init__(self, base_dir: str, vocabulary_size: int = 5000, movies: list[dict] | None = None):
        self.movies = load(base_dir, "movies") if movies is None else movies
        self.credits = load(base_dir, "credits")
        self.stop = {r["term"] for r in load(base_dir, "stop_terms")}
        self.rows = cleaned(joined_rows(self.movies, self.credits))
        self.unstemmed = [unstemmed_tags(r) for r in self.rows]
        self.tags = [stemmed(t) for t in self.unstemmed]
        self.terms = [[t for t in TERM_RE.findall(x.lower()) if t not in self.stop] for x in self.tags]
        self.counts = [Counter(ts) for ts in self.terms]
        corpus = Counter()
        for c in self.counts:
            corpus.update(c)
        kept = sorted(corpus.items(), key=lambda kv: (-kv[1], kv[0]))[:vocabulary_size]
        self.vocab = sorted(t for t, _ in kept)
        self.corpus = corpus
        self.term_id = {t: i for i, t in enumerate(self.vocab)}
        n, v = len(self.rows), len(self.vocab)
        x = np.zeros((n, v), dtype=np.float64)
        for i, c in enumerate(self.counts):
            for t, k in c.items():
                if t in self.term_id:
                    x[i, self.term_id[t]] = k
        self.x = x
        dot = x @ x.T
        ss = np.einsum("ij,ij->i", x, x)
        den = np.sqrt(ss[:, None] * ss[None, :])
        with np.errstate(divide="ignore", invalid="ignore"):
            self.scores = np.where(den > 0, dot / np.where(den > 0, den, 1.0), 0.0)

    @property
    def n(self) -> int:
        return len(self.rows)

    def ranked(self, seed: int, half: bool = False) -> list[int]:
        s = self.scores[seed]
        if half:
            s = s.astype(np.float16).astype(np.float64)
        return sorted(range(self.n), key=lambda j: (-s[j], j))

    def recommend(self, seed: int, k: int = 5, skip: str = "first", half: bool = False) -> list[int]:
        order = self.ranked(seed, half)
        if skip == "first":
            return order[1 : k + 1]
        return [j for j in order if j != seed][:k]

    def first_pos(self, title: str):
        for i, r in enumerate(self.rows):
            if r["title"] == title:
                return i
        return None
