"""What stored tables leave on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from cinesim.operators.similarity import BLOCK_FILES, stored_blocks
from cinesim.sources.store import new_run_dir, write_table


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffle_files(spark), spark.conf.get(setting)
    rows = spark.range(10_000).repartition(5, "id").groupBy((F.col("id") % 100).alias("k")).count()
    stored = write_table(rows, f"{new_run_dir(spark, 'test')}/counts")
    until = time.time() + 10  # Spark removes the files in the background
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(setting) == was
    assert sorted(stored.collect()) == sorted(rows.collect())


def test_stored_tables_are_compressed_well(spark):
    path = f"{new_run_dir(spark, 'test')}/compressed"
    write_table(spark.range(10), path)
    files = spark.read.format("binaryFile").load(f"{path}/*.parquet").select("path").collect()
    assert files and all(".zstd." in f.path for f in files)


def test_many_blocks_share_few_files(spark):
    postings = spark.range(400).select(F.col("id").alias("pos"), F.lit(1).cast("long").alias("term_id"), F.lit(1).cast("long").alias("n"))
    blocks = stored_blocks(postings, 400, 10)
    assert blocks.count() == 40
    assert len(blocks.inputFiles()) <= BLOCK_FILES
