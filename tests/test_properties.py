"""Property checks: Spark expressions against their plain-Python definitions on generated inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinesim.functions import text
from cinesim.functions.precision import to_half

# Every white-space character Python's str.split() knows, plus ordinary letters and punctuation.
SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Letters, digits and punctuation, with a zero-width space and a soft hyphen, which are not white space.
WORDISH = "aZ\u00e99_-,.'\u00df\u03a3\u00e7\u5b57\u200b\u00ad"
STRINGS = st.lists(st.text(alphabet=SPACES + WORDISH, max_size=40), min_size=1, max_size=30)


@settings(max_examples=25, deadline=None)
@given(STRINGS)
def test_split_words_equals_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.split_words(F.col("s"))).collect()]
    assert got == [v.split() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=60))
def test_half_rounding_properties(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    once = df.select(to_half(F.col("x")).cast("double").alias("h"))
    rows = [r[0] for r in once.select("h", to_half(F.col("h")).alias("hh")).collect()]
    twice = [r[1] for r in once.select("h", to_half(F.col("h")).alias("hh")).collect()]
    assert rows == [float(v) for v in np.asarray(values).astype(np.float16).astype(np.float64)]
    assert twice == rows
    order = np.argsort(values, kind="stable")
    assert all(rows[a] <= rows[b] for a, b in zip(order, order[1:]))
