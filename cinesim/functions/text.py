"""Column expressions for the text side of the tag builder.

All of these are built-in Spark expressions, so they run inside the JVM and
are planned and pipelined by Catalyst like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.split()`` understands it: Unicode category Zs
# plus the characters of bidirectional class WS, B or S (tab, line feed,
# vertical tab, form feed, carriage return, U+001C to U+001F, U+0085 and the
# line and paragraph separators).
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# A maximal run of non-white-space characters.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# A term of the counter: a run of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def split_words(text: Column) -> Column:
    """Split on runs of white space with no empty tokens; null stays null."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def squash_spaces(names: Column) -> Column:
    """Delete every U+0020 inside each name of an array (other spaces are kept)."""
    return F.transform(names, lambda x: F.replace(x, F.lit(" "), F.lit("")))


def join_tokens(tokens: Column) -> Column:
    """Join an array of tokens with single spaces."""
    return F.array_join(tokens, " ")


def extract_terms(tags: Column) -> Column:
    """Terms of a tag document: lower-cased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(tags), F.lit(TERM_PATTERN), 0)
