"""Terms, term counts, the vocabulary and the postings of items.

Terms of an item are runs of two or more word characters in its lower-cased
tag document, after stop terms are removed.  The vocabulary keeps the terms
with the highest total count (ties by term, code-point order) and numbers them
alphabetically.  Postings are the sparse count matrix: one row per item and
vocabulary term present in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesim.functions import text

DEFAULT_VOCABULARY_SIZE = 5000


def tokenized_terms(items: DataFrame) -> DataFrame:
    """``pos, terms``: terms of each item in document order, repeats kept (stop terms still in)."""
    return items.select("pos", text.extract_terms(F.col("tags")).alias("terms"))


def filtered_terms(items: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``pos, terms`` with every stop term removed, order and repeats of the rest kept."""
    terms = tokenized_terms(items)
    exploded = terms.select("pos", F.posexplode("terms").alias("i", "term"))
    kept = exploded.join(stop_terms.select("term"), "term", "left_anti")
    regrouped = kept.groupBy("pos").agg(F.sort_array(F.collect_list(F.struct("i", "term"))).alias("t"))
    out = terms.select("pos").join(regrouped, "pos", "left")
    return out.select("pos", F.coalesce(F.col("t.term"), F.array().cast("array<string>")).alias("terms"))


def term_counts(items: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``pos, term, n``: occurrences of each non-stop term in each item.

    Counting first and removing stop terms from the counted rows means the
    filter sees one row per (item, term) rather than one per occurrence.
    """
    counts = (
        items.select("pos", F.explode(text.extract_terms(F.col("tags"))).alias("term"))
        .groupBy("pos", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(stop_terms.select("term"), "term", "left_anti").select("pos", "term", "n")


def corpus_counts(counts: DataFrame) -> DataFrame:
    """``term, corpus_count``: total occurrences of each term over all items."""
    return counts.groupBy("term").agg(F.sum("n").cast("long").alias("corpus_count"))


def top_vocabulary(counts: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE) -> DataFrame:
    """``term_id, term, corpus_count`` of the ``size`` most frequent terms.

    The cut is a distributed top-n (each task keeps its best ``size``), and the
    alphabetical numbering runs over at most ``size`` rows.
    """
    kept = corpus_counts(counts).orderBy(F.desc("corpus_count"), F.asc("term")).limit(size)
    return kept.select(
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"), "term", "corpus_count"
    )


def postings(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``pos, term_id, n`` for vocabulary terms.

    The vocabulary is bounded by its size parameter, so it is broadcast and the
    count rows are never shuffled for this join.
    """
    return counts.join(F.broadcast(vocabulary.select("term", "term_id")), "term").select(
        "pos", "term_id", F.col("n").cast("long").alias("n")
    )


def cut_ties(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Terms whose corpus count equals the smallest kept count, and whether each was kept.

    Empty when every term was kept.
    """
    corpus = corpus_counts(counts)
    n_terms = corpus.count()
    n_kept = vocabulary.count()
    if n_kept >= n_terms:
        return corpus.limit(0).select("term", "corpus_count", F.lit(True).alias("kept"))
    c = vocabulary.agg(F.min("corpus_count")).first()[0]
    kept = F.broadcast(vocabulary.select("term", F.lit(True).alias("kept")))
    return (
        corpus.where(F.col("corpus_count") == c)
        .join(kept, "term", "left")
        .select("term", "corpus_count", F.coalesce("kept", F.lit(False)).alias("kept"))
    )


def document_frequency(postings_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term_id, term, items, corpus_count`` for each vocabulary term."""
    df = postings_df.groupBy("term_id").agg(F.count(F.lit(1)).alias("items"))
    return (
        vocabulary.join(df, "term_id", "left")
        .select("term_id", "term", F.coalesce("items", F.lit(0)).cast("long").alias("items"), "corpus_count")
    )


def empty_items(items: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Items with no vocabulary term: they score 0 with everything."""
    return items.join(postings_df.select("pos").distinct(), "pos", "left_anti").select("pos", "id", "title")
