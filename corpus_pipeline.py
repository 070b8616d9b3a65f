"""From raw documents to training tokens: the stages of the text pipeline, in order.

Every stage takes the documents that the one before it kept, written as Parquet and
read again, so a lost executor repeats one stage at most.  Stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.llm import near_duplicates, piece_lattice, pseudonyms, source_mix, texts, toxicity
from cinesim.sources.store import new_run_dir, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels in ``folder``, doesn't reject."""
    score = toxicity.toxicity_scorer(spark, toxicity.train(docs, texts.read_labels(spark, folder)))
    return docs.select(*COLUMNS, score("text").alias("_score")).where(F.col("_score") < toxicity.THRESHOLD).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the first by id.

    Shingles have five words and a similarity of 0.8 links.
    """
    return near_duplicates.without_near_duplicates(docs.select(*COLUMNS), words=5, percent=80)


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with pseudonyms for personal data.

    The key is the session's setting ``spark.cinesim.pseudonymKey``.  Without one, a run gets a random
    key that nobody keeps: values stay linked within the run, and nothing can be traced back.
    """
    key = spark.conf.get("spark.cinesim.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymised(docs.select(*COLUMNS), key).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the proportions of the mix; those taken twice come twice."""
    return source_mix.mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_lattice.encoded_texts(docs, piece_lattice.Pieces.load(piece_lattice.model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymise),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    work_dir = new_run_dir(spark, "corpus")
    docs = texts.read_documents(spark, folder)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), f"{work_dir}/{name}")
    return docs
