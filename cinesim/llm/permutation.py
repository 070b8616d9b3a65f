"""A keyed permutation of the numbers below ``n``, computed for each number on its own."""

from __future__ import annotations

import numpy as np

from cinesim.llm.texts import mixed


def permuted(numbers: np.ndarray, n: np.ndarray, key: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Where each of ``numbers`` (below its ``n``) goes under the permutation that ``key`` names.

    A balanced Feistel network permutes the next even number of bits; results
    of ``n`` or more are sent through it again until they fall below ``n``.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask, n = (np.uint64(1) << half) - np.uint64(1), n.astype(np.uint64)
    out, open_ = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while open_.any():
        left, right = out[open_] >> half[open_], out[open_] & mask[open_]
        for turn in range(rounds):
            left, right = right, left ^ (mixed(right + key[open_] + np.uint64(turn << 40)) & mask[open_])
        out[open_] = (left << half[open_]) | right
        open_ &= out >= n
    return out.astype(np.int64)
