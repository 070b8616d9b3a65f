from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, size int, key string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with null, empty, repeated, very long and nearly equal texts, and columns that clash with results."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re", "no") for b in ("na", "vi", "so", "pe", "du")]
    base = [rng.choice(words) for _ in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    texts = {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: "", 5: None, 6: " \t\n", 7: "one two three", 8: "One two THREE", 9: "a",
        10: " ".join(rng.choice(words) for _ in range(30_000)), 11: "x" * 50_000, 12: "día ñandú 東京都 \U0001f600 ▁ <s>\tq", 13: "one two three four",
    }
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", k, 0.5, 1, "k") for k, t in texts.items()]
    return [*rows, rows[0], (None, "one two three", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
