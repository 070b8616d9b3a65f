"""Text quality: a factorisation machine over hashed words and structure statistics.

A text becomes a sparse vector: its distinct words, hashed, and statistics of
its bytes, words and lines, with its length as metadata.  The model has a
weight and a short factor vector per feature; the product of two features'
factor vectors weighs their pair.  All pairs are scored in time linear in the
number of features, since the sum over pairs of ``<v_i, v_j> x_i x_j`` equals
half of ``|sum v_i x_i|^2 - sum |v_i x_i|^2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.llm.texts import encoded, fold_of, labelled_sample, read_documents, read_labels, word_hashes

WORD_BITS = 16
FACTORS = 8
#: At most this many labelled texts with label 0 and label 1 are used for training.
SAMPLE = (2500, 2500)
THRESHOLD = 0.7
STATISTICS = (
    "symbols", "capitals", "digits", "punctuation", "other_bytes", "distinct_words", "adjacent_repeats",
    "word_length", "repeated_lines", "words_per_line", "log_words", "log_bytes", "no_words",
)
N_FEATURES = (1 << WORD_BITS) + len(STATISTICS)

_CLASS = np.zeros(256, dtype=np.uint8)  # 0: letters and white space
_CLASS[[ord(c) for c in "#*$%&|<>{}[]=_~^\\/@+"]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in ".,;:!?\"'()-"]] = 4
_CLASS[128:] = 5


def statistics(text: str, data: np.ndarray, words: np.ndarray, distinct: int) -> list[float]:
    """The values named in ``STATISTICS``, each between 0 and about 1."""
    if not len(words):
        return [0.0] * (len(STATISTICS) - 2) + [np.log1p(len(data)) / 12, 1.0]
    classes = np.bincount(_CLASS[data], minlength=6)[1:] / len(data)
    lines = [line for line in text.split("\n") if line]
    return [
        *np.minimum(1, classes * [8, 2, 8, 8, 2]),
        distinct / len(words),
        float(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0.0,
        min(1.0, len(data) / len(words) / 16),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(words) / len(lines) / 100),
        np.log1p(len(words)) / 12,
        np.log1p(len(data)) / 12,
        0.0,
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text; null counts as empty."""
    data = encoded(text)
    words = word_hashes(data)
    ids = np.unique(words)
    slots = np.unique(ids >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    stats = statistics(text or "", data, words, len(ids))
    return (
        np.concatenate([slots, np.arange(1 << WORD_BITS, N_FEATURES, dtype=np.int32)]),
        np.concatenate([np.full(len(slots), 1 / np.sqrt(max(1, len(slots)))), stats]).astype(np.float32),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # one row per feature

    def score(self, text: str | None) -> float:
        ids, x = features(text)
        v = self.factors[ids] * x[:, None]
        pairs = 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ids] @ x + pairs, -30, 30))))


def fit(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1, penalty: float = 1e-5
) -> FactorisationMachine:
    """Train by AdaGrad on the feature vectors of labelled texts, in an order that is the same in every run."""
    rng = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(N_FEATURES)
    factors = rng.normal(0, 0.05, (N_FEATURES, FACTORS))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(bias, weights, factors * 0)
    seen_w, seen_v, seen_b = np.full(N_FEATURES, 1e-2), np.full(factors.shape, 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            ids, x = (np.concatenate([texts[i][k] for i in part]) for k in (0, 1))
            first = np.cumsum([0, *(len(texts[i][0]) for i in part[:-1])])
            row = np.repeat(np.arange(len(part)), np.diff([*first, len(ids)]))
            v = factors[ids] * x[:, None]
            total = np.add.reduceat(v, first)
            margin = bias + np.add.reduceat(weights[ids] * x, first) + 0.5 * (total**2 - np.add.reduceat(v**2, first)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            used, column = np.unique(ids, return_inverse=True)
            pull = error[row] * x
            grad_w = np.bincount(column, pull, minlength=len(used)) + penalty * weights[used]
            each = pull[:, None] * (total[row] - v)
            grad_v = np.stack([np.bincount(column, each[:, f], minlength=len(used)) for f in range(FACTORS)], axis=1) + penalty * factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += error.sum() ** 2
            weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            factors[used] -= rate * grad_v / np.sqrt(seen_v[used])
            bias -= rate * error.sum() / np.sqrt(seen_b)
    return FactorisationMachine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def train(documents: DataFrame, labels: DataFrame, learnable: Column | None = None, sample_rows: tuple[int, int] = SAMPLE) -> FactorisationMachine:
    """Train on a bounded sample of labelled documents (``labels``: doc_id, quality).

    Tasks turn the texts into feature vectors of at most ``N_FEATURES`` values;
    only those reach Spark's driver.
    """
    sample = labelled_sample(documents, labels, "quality", F.lit(True) if learnable is None else learnable, sample_rows)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [features(t) for t in rows.text]
            yield pd.DataFrame(
                {"doc_id": rows.doc_id, "label": rows.label, "ids": [i.tobytes() for i, _ in found], "x": [x.tobytes() for _, x in found]}
            )

    rows = sample.mapInPandas(vectors, "doc_id long, label int, ids binary, x binary").toPandas().sort_values("doc_id")
    vectors_of = [(np.frombuffer(i, np.int32), np.frombuffer(x, np.float32)) for i, x in zip(rows.ids, rows.x, strict=True)]
    return fit(vectors_of, rows.label.to_numpy(dtype=np.float64))


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    Labels of the fold ``held_out`` are never learnt from.  Null texts are scored as
    empty ones, repeated rows get equal scores, other columns are ignored, and an
    empty table gives an empty result.
    """
    model = train(documents, labels, fold_of("doc_id", folds) != held_out)
    shared, kind = documents.sparkSession.sparkContext.broadcast(vars(model)), FactorisationMachine  # plain values, as workers may lack this package

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(kind(**shared.value).score).astype("float64")

    return documents.select("doc_id", score("text").alias("score")).select(
        "doc_id",
        F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents in ``folder``."""
    return quality_scores(read_documents(spark, folder), read_labels(spark, folder))
