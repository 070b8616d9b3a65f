"""Words, hashes and labelled samples shared by the text operators.

A word is a run of characters other than the ASCII white space characters
(space, tab, newline, vertical tab, form feed, carriage return).  In UTF-8 no
other character contains those bytes, so words are found on the encoded bytes
of a whole text with NumPy, without one Python step per word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD = r"[^\x20\x09-\x0D]+"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(2024)
BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64)
SLOT_KEYS = _random.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.cumprod(np.full(256, MULTIPLIER))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def encoded(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; a null text is empty and a lone surrogate becomes ``?``."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it."""
    gap = np.ones(len(data) + 2, dtype=np.int8)
    gap[1:-1] = WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(gap))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    global _powers
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * int(lengths.max()), MULTIPLIER))
    first = np.cumsum(lengths) - lengths
    letters = data[~WHITE_SPACE[data]]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(BYTE_KEYS[letters] * _powers[place], first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive word hashes; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for slot in range(size):
        total += words[slot : slot + n] * SLOT_KEYS[slot]
    return mixed(total)


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learnable: Column, per_class: tuple[int, int]) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents with label 0 and label 1.

    The choice follows a hash of the id, so it is the same in every run.  Only
    the chosen ids, bounded by ``per_class``, are sent to the scan of the texts.
    """
    known = labels.where(learnable & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value, most in enumerate(per_class):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
