"""Order MinHash fingerprints, which tell how near two texts are in edit distance.

A text is a sequence of overlapping k-mers of characters; repeats of a k-mer are
numbered, so that each is distinct.  For every hash function the few k-mers with
the least hashes are selected and put back into text order, and the hash of that
tuple is one entry of the fingerprint.  Two texts agree in an entry only if they
share these k-mers in the same order, which plain MinHash does not see.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinesim.llm.texts import MULTIPLIER, mixed

LENGTH = 6
SELECTED = 2
ENTRIES = 32
DIGITS = 8
#: The hash functions: odd factors, since the k-mers are hashed well already.
_TIMES = np.random.default_rng(99).integers(1, 2**62, ENTRIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: So many k-mers are expected below the threshold that prefilters the least ones.
_EXPECTED = 8 * SELECTED


def kmer_hashes(text: str) -> np.ndarray:
    """One hash per k-mer, repeats numbered in text order; a shorter text is one k-mer, an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return codes
    size = min(LENGTH, len(codes))
    n = len(codes) - size + 1
    found = np.zeros(n, np.uint64)
    for k in range(size):
        found = found * MULTIPLIER + codes[k : k + n]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ordered, place = found[order], np.arange(n)
    first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1]), place, 0))
    later = np.flatnonzero(place > first)
    found[order[later]] = mixed(ordered[later] + (place - first)[later].astype(np.uint64) * MULTIPLIER)
    return found


def least(found: np.ndarray, below: np.uint64 | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry, order key and position of every k-mer whose key is below a bound."""
    places, keys = [], []
    for times in _TIMES:
        key = found * times
        at = np.flatnonzero(key < below) if below is not None else np.arange(len(found))
        places.append(at)
        keys.append(key[at])
    return np.repeat(np.arange(ENTRIES), [len(at) for at in places]), np.concatenate(keys), np.concatenate(places)


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of a whole text as hexadecimal digits; null counts as empty."""
    found = kmer_hashes(text or "")
    if not len(found):
        return "0" * (DIGITS * ENTRIES)
    take = min(SELECTED, len(found))
    bound = np.uint64(int(2**64 * _EXPECTED / len(found))) if len(found) > 2 * _EXPECTED else None
    entry, key, at = least(found, bound)
    if bound is not None and np.bincount(entry, minlength=ENTRIES).min() < take:
        entry, key, at = least(found, None)
    order = np.lexsort((key, entry))
    first = np.searchsorted(entry[order], np.arange(ENTRIES))
    chosen = np.sort(at[order][first[:, None] + np.arange(take)], axis=1)
    total = np.zeros(ENTRIES, np.uint64)
    for k in range(take):
        total = mixed(total * MULTIPLIER + found[chosen[:, k]])
    return (total >> np.uint64(32)).astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprints of a column of texts.  Equal texts have equal ones; null and empty texts share one of zeros."""
    return texts.map(fingerprint_of, na_action=None).astype(object)


def likeness(one: str, other: str) -> Column:
    """The share of entries in which two fingerprint columns agree, from 0 to 1; null if either is null."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(ENTRIES - 1)),
        F.lit(0),
        lambda n, k: n + (F.substr(F.col(one), k * DIGITS + 1, F.lit(DIGITS)) == F.substr(F.col(other), k * DIGITS + 1, F.lit(DIGITS))).cast("int"),
    )
    return same / F.lit(float(ENTRIES))
