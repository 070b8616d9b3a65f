"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

Every text is a set of hashed character n-grams.  On labelled texts each n-gram
gets a log-count ratio: how much likelier it is in toxic texts than in others.
A logistic regression is trained on the n-grams scaled by these ratios, and the
product of ratio and weight is the n-gram's final weight.  Scoring adds up the
weights of the n-grams that a text contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.llm.texts import MULTIPLIER, encoded, fold_of, labelled_sample, read_documents, read_labels

SIZES = (4, 5)
BITS = 20
#: At most this many labelled texts with label 0 and label 1 are used for training.
SAMPLE = (2500, 2500)
#: An n-gram has a weight only if so many texts of the sample contain it.
LEAST_TEXTS = 5
#: ... and if it is at least so many times likelier in one class (as a natural logarithm).
LEAST_RATIO = 0.7
THRESHOLD = 0.7
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def ngram_ids(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams of the bytes of a text, A-Z lower-cased; texts shorter than an n-gram have none."""
    data = _FOLD[encoded(text)]
    found = []
    for size in SIZES:
        n = len(data) - size + 1
        if n > 0:
            packed = np.zeros(n, dtype=np.uint64)
            for k in range(size):
                packed = (packed << np.uint64(8)) | data[k : k + n]
            found.append(((packed + np.uint64(size)) * MULTIPLIER) >> np.uint64(64 - BITS))
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.empty(0, np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[ngram_ids(text)].sum() + self.bias, -30, 30))))


def fit(sets: list[np.ndarray], labels: np.ndarray, rounds: int = 200, penalty: float = 1e-5, smoothing: float = 1.0) -> ToxicityModel:
    """Train on the n-gram sets of labelled texts; with one class only, every text gets that class's share."""
    size, n = 1 << BITS, max(1, len(sets))
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    toxic, clean = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for ids, label in zip(sets, labels, strict=True):
        (toxic if label else clean)[ids] += 1
    ratio = np.log((toxic + smoothing) / (labels.sum() + 2 * smoothing)) - np.log((clean + smoothing) / ((1 - labels).sum() + 2 * smoothing))
    ratio[(toxic + clean < LEAST_TEXTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
    kept = [ids[ratio[ids] != 0] for ids in sets]
    ids, row = np.concatenate(kept), np.repeat(np.arange(n), [len(k) for k in kept])
    used, column = np.unique(ids, return_inverse=True)
    value = ratio[ids]
    weight, bias, speed, fast = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    step = 4 / max(1e-9, np.bincount(row, value**2, minlength=n).mean())
    for _ in range(rounds):
        margin = np.bincount(row, value * weight[column], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        speed = 0.9 * speed - step * (np.bincount(column, value * error[row], minlength=len(used)) / n + penalty * weight)
        fast = 0.9 * fast - 0.1 * error.mean()
        weight, bias = weight + speed, bias + fast
    weights = np.zeros(size, np.float32)
    weights[used] = weight * ratio[used]
    return ToxicityModel(weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, learnable: Column | None = None, sample_rows: tuple[int, int] = SAMPLE) -> ToxicityModel:
    """Train on a bounded sample of labelled documents (``labels``: doc_id, toxic).

    ``learnable`` tells which labels may be learnt from.  Tasks turn the texts
    into n-gram sets, of bounded size each; only those reach Spark's driver.
    """
    sample = labelled_sample(documents, labels, "toxic", F.lit(True) if learnable is None else learnable, sample_rows)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows.doc_id, "label": rows.label, "ids": [ngram_ids(t).tobytes() for t in rows.text]})

    rows = sample.mapInPandas(sets, "doc_id long, label int, ids binary").toPandas().sort_values("doc_id")
    return fit([np.frombuffer(x, np.int32) for x in rows.ids], rows.label.to_numpy(dtype=np.float64))


def toxicity_scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from texts to scores from 0 to 1; null and empty texts get the score of no n-grams."""
    shared, kind = spark.sparkContext.broadcast(vars(model)), ToxicityModel  # plain values, as workers may lack this package

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(kind(**shared.value).score).astype("float64")

    return score


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    Labels of the fold ``held_out`` are never learnt from.  Repeated rows get equal
    scores, other columns are ignored, and an empty table gives an empty result.
    """
    model = train(documents, labels, fold_of("doc_id", folds) != held_out)
    score = toxicity_scorer(documents.sparkSession, model)
    return documents.select("doc_id", score("text").alias("score")).select(
        "doc_id",
        F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents in ``folder``."""
    return toxicity_scores(read_documents(spark, folder), read_labels(spark, folder))
