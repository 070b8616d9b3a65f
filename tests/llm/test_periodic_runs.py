"""Periodic runs against a search over all periods and starts."""

from __future__ import annotations

import random

import pytest

from cinesim.llm.periodic_runs import found_runs, periodic_runs
from cinesim.llm.texts import encoded, word_hashes


def runs_by_force(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                part = words[start:end]
                smallest = next(p for p in range(1, q + 1) if part[p:] == part[: len(part) - p])
                if len(part) >= max(24, 3 * q) and smallest == q:
                    found.append((start, len(part), q))
                start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_by_force(words, runs):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]


def invented_texts():
    rng = random.Random(11)
    texts = ["", " ", "a " * 23, "a " * 24, "a b " * 200, ("a " * 30 + "b ") * 9, ("x y " * 14 + "z ") * 4]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(1, 400):
            unit = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 15, 16, 17, 33, 50]))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 300)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_match_brute_force():
    for text in invented_texts():
        words = text.split()
        assert periodic_runs(word_hashes(encoded(text))) == runs_by_force(words)


def test_runs_are_cut_to_their_first_period(spark, odd_documents, no_documents):
    texts = [*invented_texts()[:40], None, "día x " * 30]
    rows = found_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = runs_by_force(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed == " ".join(kept_by_force(words, runs))
    assert sorted(r.doc_id or 0 for r in found_runs(odd_documents).collect()) == sorted(r.doc_id or 0 for r in odd_documents.collect())
    assert found_runs(no_documents).collect() == []


def test_shorter_runs_than_the_windows_find_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(word_hashes(encoded("a b")), least_words=10)
