"""Jobs over terms, vocabulary and postings of the item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesim.operators import catalog, tags, vectors
from cinesim.plans.build import CatalogBuild
from cinesim.sources.tables import read_credits, read_movies


def tokenize_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``pos, terms``: the counter's terms of each item, stop terms still in."""
    return vectors.tokenized_terms(CatalogBuild.from_exports(spark, base_dir).items)


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    b = CatalogBuild.from_exports(spark, base_dir)
    return vectors.filtered_terms(b.items, b.stop_terms)


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return CatalogBuild.from_exports(spark, base_dir).term_counts.select("pos", "term", "n")


def top_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return CatalogBuild.from_exports(spark, base_dir).vocabulary.select("term_id", "term", "corpus_count")


def vocabulary_cut_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    b = CatalogBuild.from_exports(spark, base_dir)
    return vectors.cut_ties(b.term_counts, b.vocabulary)


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    b = CatalogBuild.from_exports(spark, base_dir)
    return vectors.document_frequency(b.postings, b.vocabulary)


def build_count_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes vocabulary and postings; returns the postings ``pos, term_id, n``."""
    b = CatalogBuild.from_exports(spark, base_dir)
    b.vocabulary
    return b.postings.select("pos", "term_id", "n")


def empty_items(spark: SparkSession, base_dir: str) -> DataFrame:
    b = CatalogBuild.from_exports(spark, base_dir)
    return vectors.empty_items(b.items, b.postings)


def stem_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``token, stem`` for every distinct white-space token of the unstemmed tag documents."""
    joined = catalog.cleaned_join(read_movies(spark, base_dir), read_credits(spark, base_dir))
    return tags.distinct_token_stems(tags.with_unstemmed_tags(joined))
