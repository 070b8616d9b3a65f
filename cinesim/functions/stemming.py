"""Stemming as vectorised (Arrow-batched) pandas UDFs.

The functions run in Python workers on Arrow batches; the package is pickled
by value, so executors need no installed copy of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cinesim.functions import porter


@pandas_udf(StringType())
def stem_document(texts: pd.Series) -> pd.Series:
    """Replace each white-space token of each document by its stem; tokens rejoin with single spaces.

    A memo per Arrow batch means a frequent token is stemmed once per batch
    rather than once per occurrence.
    """
    memo: dict = {}
    return texts.map(lambda t: porter.stem_text(t, memo))


@pandas_udf(StringType())
def stem_token(tokens: pd.Series) -> pd.Series:
    """Stem of each single token."""
    return tokens.map(lambda t: None if t is None else porter.stem(t))
