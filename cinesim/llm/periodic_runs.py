"""Finding and collapsing periodic runs of words, such as a phrase that a text repeats over and over.

A run is a stretch of words with a smallest period ``q``: every word equals the one ``q``
words before it, and no neighbouring word continues this.  Runs are found online: the
words are read in order, an earlier occurrence of a word at distance ``q`` adds one to the
match length of diagonal ``q``, and a diagonal that a word does not continue ends and
emits its run if it is long enough.

Most earlier occurrences of a word are chance.  So a word only meets the nearest
occurrence of itself *with the words after it*: in a run that is at least three periods
long, a window of at least ``q`` words occurs exactly ``q`` words earlier and no nearer.
Windows of 16, 32, 64 ... words serve periods up to their own length, so few
diagonals are active at a time and a text takes time in proportion to n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cinesim.llm.texts import SLOT_KEYS, encoded, mixed, window_hashes, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
_WINDOW = 16

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def nearest_earlier(windows: np.ndarray) -> np.ndarray:
    """How far before each window the last equal one starts; 0 if there is none."""
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    lags = np.zeros(len(windows), np.int64)
    lags[order[again + 1]] = order[again + 1] - order[again]
    return lags


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word hashes, by start, then period.

    A run has at least ``least_words`` (24 or more) words and ``least_periods`` (3 or more) periods.
    """
    if least_words < LEAST_WORDS or least_periods < LEAST_PERIODS:
        raise ValueError(f"runs need at least {LEAST_WORDS} words and {LEAST_PERIODS} periods")
    found, size, shortest = [], _WINDOW, 1
    windows = window_hashes(words, size)
    while len(windows) > 1:
        lags = nearest_earlier(windows)
        if not lags.any():
            break
        at = np.flatnonzero((lags >= shortest) & (lags <= size))
        active: dict[int, tuple[int, int]] = {}  # match length of each diagonal, and the window that continued it last
        for i, lag in [*zip(at.tolist(), lags[at].tolist(), strict=True), *[(len(words) + size, lag) for lag in np.unique(lags[at]).tolist()]]:
            matches, last = active.get(lag, (0, i - 1))
            if last < i - 1:
                length = lag + matches + size - 1
                if length >= max(least_words, least_periods * lag):
                    found.append((last - matches + 1 - lag, length, lag))
                matches = 0
            active[lag] = (matches + 1, i)
        # Two windows side by side make one of twice the size.
        windows = mixed(windows[:-size] * SLOT_KEYS[0] + windows[size:] * SLOT_KEYS[1])
        size, shortest = 2 * size, size + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that repeat the first period of a run."""
    if runs:
        edge = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edge[start + period] += 1
            edge[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(words)


def found_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``documents`` (doc_id, text).

    ``runs`` are listed by start, then period; ``collapsed`` is the text with each run cut to
    its first period and single spaces between words.  Null, empty and blank texts have no
    words, no runs and an empty ``collapsed``.  Repeated rows get equal rows, other columns
    are ignored, and an empty table gives an empty result.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows.text:
                data = encoded(text)
                words = data.tobytes().split()
                runs = periodic_runs(word_hashes(data), least_words, least_periods)
                found.append((len(words), [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], collapsed_words(words, runs).decode()))
            yield pd.DataFrame(found, columns=["n_words", "runs", "collapsed"]).assign(doc_id=rows.doc_id.to_numpy())[["doc_id", "n_words", "runs", "collapsed"]]

    return documents.select("doc_id", "text").mapInPandas(search, RUNS)
