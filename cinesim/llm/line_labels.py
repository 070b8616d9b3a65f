"""Line labelling: a linear-chain conditional random field marks content and boilerplate lines.

Every line gets one bucketed value per property in ``BUCKETS``: its length,
symbols, capitals, repetition, opening words and so on.  The field scores the
label of a line from these values and from the label of the line before it, so
a doubtful line follows its neighbours.  Viterbi decoding finds the best labels
of a whole text, and a text is kept if enough of its characters are content.

Training needs no labels of single lines.  Lines of good documents count as
content, except those that stand in many different surroundings (licences,
banners); all lines of bad documents count as boilerplate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.llm.texts import SLOT_KEYS, encoded, labelled_sample, mixed, read_documents, read_labels, window_hashes, word_hashes, word_spans

#: Upper bounds of each property's buckets; the last bucket is open.
BUCKETS = {
    "words": (0, 2, 9, 29),
    "symbols": (0, 0.02, 0.08),
    "capitals": (0.15, 0.5),
    "digits": (0, 0.05, 0.2),
    "word_length": (3, 8, 12),
    "distinct_words": (0.3, 0.6),
    "bars": (0, 0.01),
    "repeats_earlier_line": (0,),
}
OPENINGS = 1 << 15
_OFFSETS = np.cumsum([0, *(len(b) + 1 for b in BUCKETS.values())])
N_VALUES = int(_OFFSETS[-1]) + OPENINGS

#: At most this many bad and good documents are used for training; bad ones are the minority in most corpora.
SAMPLE = (400, 2400)
#: A line found after so many different lines is boilerplate, even in good documents.
LEAST_SURROUNDINGS = 6
CONTENT_SHARE = 1 / 3
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CLASSES = np.stack([SYMBOLS, np.isin(np.arange(256), range(65, 91)), np.isin(np.arange(256), range(48, 58)), np.arange(256) == ord("|")]).astype(np.int32)


def line_values(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line: its property values (as numbers below ``N_VALUES``), its hash, and its length in bytes."""
    data = np.append(encoded(text), np.uint8(10))
    ends = np.flatnonzero(data == 10) + 1
    first = np.append(0, ends[:-1])
    size = ends - first - 1
    symbols, capitals, digits, bars = (np.add.reduceat(c[data], first) for c in _CLASSES)
    words, (starts, _) = word_hashes(data), word_spans(data)
    line = np.searchsorted(ends, starts, side="right")
    n_words = np.bincount(line, minlength=len(ends))
    distinct = np.bincount(np.unique(np.stack([line.astype(np.uint64), words]), axis=1)[0].astype(int), minlength=len(ends)) if len(words) else n_words
    opening, whole = np.zeros(len(ends), np.uint64), np.zeros(len(ends), np.uint64)
    at = np.cumsum(n_words) - n_words
    for slot in range(3):
        has = n_words > slot
        opening[has] += words[at[has] + slot] * SLOT_KEYS[slot]
    np.add.at(whole, line, words * (np.arange(len(words), dtype=np.uint64) - at[line].astype(np.uint64) + np.uint64(1)))
    whole, seen = mixed(whole), set()
    again = np.array([h in seen or seen.add(h) is not None for h in whole.tolist()], dtype=np.int32)
    some = np.maximum(1, size)
    found = (n_words, symbols / some, capitals / some, digits / some, size / np.maximum(1, n_words), distinct / np.maximum(1, n_words), bars / some, again)
    values = [np.searchsorted(bounds, x) + offset for bounds, offset, x in zip(BUCKETS.values(), _OFFSETS, found, strict=False)]
    values.append((mixed(opening) % np.uint64(OPENINGS)).astype(np.int64) + _OFFSETS[-1])
    return np.stack(values, axis=1).astype(np.int32), whole, size


def decode(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi: the best labels (1: content) for per-line scores of label 1 over label 0 and a 2 x 2 step score."""
    (s00, s01), (s10, s11) = steps.tolist()
    low, high, back = 0.0, float(scores[0]), []
    for score in scores[1:].tolist():
        back.append((s10 + high > s00 + low, s11 + high > s01 + low))
        low, high = max(s00 + low, s10 + high), max(s01 + low, s11 + high) + score
    label = int(high > low)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return np.array(labels[::-1], dtype=np.int8)


def fit(values: list[np.ndarray], labels: list[np.ndarray], rounds: int = 100, rate: float = 0.15, penalty: float = 1e-5, span: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Value weights and step scores that maximise the conditional likelihood of the line labels.

    Texts are cut into chains of ``span`` lines.  Expected counts come from the
    forward-backward recursions, over all chains at once.
    """
    chains = [(v[i : i + span], y[i : i + span]) for v, y in zip(values, labels, strict=True) for i in range(0, len(v), span)]
    n, width = len(chains), len(BUCKETS) + 1
    x, y = np.full((n, span, width), N_VALUES, np.int32), np.zeros((n, span), np.int8)
    real = np.zeros((n, span), bool)
    for k, (v, own) in enumerate(chains):
        x[k, : len(v)], y[k, : len(v)], real[k, : len(v)] = v, own, True
    weights, steps = np.zeros(N_VALUES + 1), np.zeros((2, 2))
    theta = np.zeros(N_VALUES + 5)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    pairs = real[:, 1:]
    counted = np.array([[np.sum(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    for turn in range(1, rounds + 1):
        weights, steps = theta[: N_VALUES + 1], theta[N_VALUES + 1 :].reshape(2, 2)
        emit = np.stack([np.zeros((n, span)), weights[x].sum(axis=2)], axis=2)
        ahead, behind = np.zeros((n, span, 2)), np.zeros((n, span, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, span):
            ahead[:, t] = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
        for t in range(span - 2, -1, -1):
            nxt = emit[:, t + 1] + behind[:, t + 1]
            on = np.logaddexp(steps[:, 0] + nxt[:, :1], steps[:, 1] + nxt[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], on, 0)
        both = ahead + behind
        share = 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -60, 60)))
        joint = ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :]
        joint = np.exp(joint - joint.max(axis=(2, 3), keepdims=True))
        joint = (joint / joint.sum(axis=(2, 3), keepdims=True))[pairs].sum(axis=0)
        error = np.where(real, share - y, 0)
        grad = np.concatenate([np.bincount(x.ravel(), np.repeat(error.ravel(), width), minlength=N_VALUES + 1), (joint - counted).ravel()]) / real.sum()
        grad += penalty * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta = theta - rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        theta[N_VALUES] = 0
    return theta[:N_VALUES], theta[N_VALUES + 1 :].reshape(2, 2)


def train(documents: DataFrame, labels: DataFrame, sample_rows: tuple[int, int] = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on a bounded sample of documents with a known ``quality``.

    Documents that the base rules reject are left out: their lines are bad only
    by their number, and the field never decides on them.
    Without labelled documents all weights are zero and every line is content.
    """

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[not fails_base_rules(base_counts(t or "")) for t in rows.text]]
            found = [line_values(t) for t in rows.text]
            yield pd.DataFrame({"doc_id": rows.doc_id, "label": rows.label, "x": [v.tobytes() for v, _, _ in found], "h": [h.tobytes() for _, h, _ in found]})

    sample = labelled_sample(documents, labels, "quality", F.lit(True), sample_rows)
    rows = sample.mapInPandas(lines, "doc_id long, label int, x binary, h binary").toPandas().sort_values("doc_id")
    if rows.empty:
        return np.append(np.full(int(_OFFSETS[1]), 1.0), np.zeros(N_VALUES - int(_OFFSETS[1]))), np.zeros((2, 2))
    values = [np.frombuffer(x, np.int32).reshape(-1, len(BUCKETS) + 1) for x in rows.x]
    hashes = [np.frombuffer(h, np.uint64).tolist() for h in rows.h]
    before: dict[int, set[int]] = defaultdict(set)
    for own in hashes:
        for previous, line in zip([0, *own], own, strict=False):
            before[line].add(previous)
    shared = {line for line, previous in before.items() if len(previous) >= LEAST_SURROUNDINGS}
    marks = [np.array([good and line not in shared for line in own], np.int8) for good, own in zip(rows.label, hashes, strict=True)]
    return fit(values, marks)


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier line, words in repeated 5-word windows."""
    data = encoded(text)
    words = word_hashes(data)
    starts, ends = word_spans(data)
    later_bytes = int(np.count_nonzero((data & 0xC0) == 0x80))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeated = 0
    windows = window_hashes(words, 5)
    if len(windows):
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        at = np.flatnonzero(count[which] > 1)
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + 5, -1)
        repeated = int(np.count_nonzero(np.cumsum(edge)))
    return len(words), int((ends - starts).sum()) - later_bytes, int(np.count_nonzero(SYMBOLS[data])), len(lines) - len(set(lines)), repeated


def fails_base_rules(counts: tuple[int, int, int, int, int]) -> bool:
    """Fewer than 10 words, or over a fifth of the words in repeated 5-word windows."""
    return counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"


def content_decisions(documents: DataFrame, labels: DataFrame, least_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per document: base counts, whether they rule it out, its content share, and whether it is kept.

    A document that fails the base rules is not kept.  Null texts count as empty
    (no words, so not kept), repeated rows get equal rows, other columns are
    ignored, and an empty table gives an empty result.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def decide(text: str | None) -> tuple:
        weights, steps = model.value
        counts = base_counts(text or "")
        failed = fails_base_rules(counts)
        values, _, size = line_values(text or "")
        content = decode(weights[values].sum(axis=1), steps)
        share = float(size[content == 1].sum() / max(1, size.sum()))
        return (*counts, failed, not failed and share >= least_share, share)

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        for rows in batches:
            found = pd.DataFrame([decide(t) for t in rows.text], columns=names[1:])
            found.insert(0, names[0], rows.doc_id.to_numpy())
            yield found

    return documents.select("doc_id", "text").mapInPandas(rows_of, RESULT)


def keep_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content decisions for all documents in ``folder``."""
    return content_decisions(read_documents(spark, folder), read_labels(spark, folder))
