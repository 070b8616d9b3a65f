"""From joined catalog rows to one tag document per item.

A tag document concatenates, in this order: genre names, keyword names, the
overview split on white space, the first three cast names and the names of
all directors.  Each name loses its U+0020 spaces so that a multi-word name
stays one token; the document is joined with single spaces, lower-cased and
stemmed token by token.

Everything but the stemmer is a built-in expression on one row, so the whole
builder is a narrow projection: it needs no shuffle and runs wherever the
joined rows already are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesim.functions import nested, text
from cinesim.functions.stemming import stem_document, stem_token

DEFAULT_CAST_NAMES = 3  # cast members taken, in billing order
DEFAULT_DIRECTOR_JOB = "Director"  # crew job whose names are taken, matched exactly


def tag_tokens(
    cast_names: int = DEFAULT_CAST_NAMES,
    director_job: str = DEFAULT_DIRECTOR_JOB,
    decoded: dict[str, Column] | None = None,
    left_out: str | None = None,
) -> Column:
    """The unstemmed token list of a joined row, before lower-casing.

    ``decoded`` may hold already-decoded record columns by source column name;
    ``left_out`` names a column whose tokens are left out.
    """
    rec = decoded or {c: nested.decode_records(F.col(c)) for c in ("genres", "keywords", "cast", "crew")}
    genres = nested.record_names(rec["genres"])
    keywords = nested.record_names(rec["keywords"])
    cast = nested.first_names(rec["cast"], cast_names)
    directors = nested.names_with_job(rec["crew"], director_job)
    fields = {
        "genres": text.squash_spaces(genres),
        "keywords": text.squash_spaces(keywords),
        "overview": text.split_words(F.col("overview")),
        "cast": text.squash_spaces(cast),
        "crew": text.squash_spaces(directors),
    }
    return F.concat(*[tokens for column, tokens in fields.items() if column != left_out])


def with_unstemmed_tags(joined: DataFrame, **kw) -> DataFrame:
    """Add ``tags``: the lower-cased tag document before stemming."""
    return joined.withColumn("tags", F.lower(text.join_tokens(tag_tokens(**kw))))


def with_stemmed_tags(joined: DataFrame, **kw) -> DataFrame:
    """Add ``tags``: the stemmed tag document."""
    return with_unstemmed_tags(joined, **kw).withColumn("tags", stem_document(F.col("tags")))


def distinct_token_stems(unstemmed: DataFrame) -> DataFrame:
    """Token-to-stem table over the distinct white-space tokens of the documents.

    Tokens are de-duplicated with a partial aggregation before the Python
    stemmer runs, so each token is stemmed once per corpus.
    """
    tokens = unstemmed.select(F.explode(text.split_words(F.col("tags"))).alias("token")).distinct()
    return tokens.select("token", stem_token(F.col("token")).alias("stem"))
