"""Rounding of scores to IEEE binary16 (half precision), as a Spark column expression.

The serving copy of the similarity table keeps each score at half precision.
Spark has no 16-bit float type, so the rounded value is computed in double
arithmetic and stored in a 32-bit float, which holds every binary16 value
exactly.  Rounding is to nearest with ties to even, as a hardware conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_MIN_EXPONENT = -14  # smallest normal binary16 exponent; below it values are subnormal
HALF_MAX_EXPONENT = 15
HALF_MANTISSA_BITS = 10
# Magnitudes from here on round to infinity (halfway between 65504 and 65536).
HALF_OVERFLOW = 65520.0
# Positive values at or below this (half the smallest subnormal) round to zero.
HALF_ZERO_BOUND = 2.0 ** (HALF_MIN_EXPONENT - HALF_MANTISSA_BITS - 1)


def half_spacing(x: Column) -> Column:
    """Distance between neighbouring binary16 values around ``x``: ``2^(e - 10)`` for binade ``e``.

    A balanced tree of comparisons against the binade bounds ``2^e`` (five
    comparisons per value), so no logarithm and no large generated code.
    """
    ax = F.abs(x)
    exps = list(range(HALF_MIN_EXPONENT + 1, HALF_MAX_EXPONENT + 1))  # binade lower bounds above the smallest

    def build(lo: int, hi: int) -> Column:
        # Values here lie in binades exps[lo-1] .. exps[hi-1] (index -1 is the subnormal range).
        if lo == hi:
            e = HALF_MIN_EXPONENT if lo == 0 else exps[lo - 1]
            return F.lit(2.0 ** (e - HALF_MANTISSA_BITS))
        mid = (lo + hi + 1) // 2
        return F.when(ax < F.lit(2.0 ** exps[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(exps))


def to_half(x: Column) -> Column:
    """Round a double to the nearest binary16 value (ties to even), as a float; zero stays zero."""
    unit = half_spacing(x)
    rounded = F.rint(x / unit) * unit
    return F.when(F.abs(x) < F.lit(HALF_OVERFLOW), rounded).otherwise(F.signum(x) * F.lit(float("inf"))).cast("float")


def rounds_above_zero(x: Column) -> Column:
    """True when a positive ``x`` keeps a non-zero value at half precision.

    Stated on the unrounded value, so the condition reaches the Parquet scan.
    """
    return x > F.lit(HALF_ZERO_BOUND)
