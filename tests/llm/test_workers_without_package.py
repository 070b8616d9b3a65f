"""Operators on Python workers that cannot import the package, as on a cluster that only the job's own side has it on."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from tests.conftest import data_dir

JOB = """
import sys, tempfile
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", tempfile.mkdtemp(dir=sys.argv[3])).getOrCreate()
try:
    spark.range(1).rdd.map(lambda _: __import__("cinesim")).collect()
    raise SystemExit("the workers have the package")
except Exception as error:
    assert "No module named" in str(error)
sys.path.insert(0, sys.argv[1])
from cinesim.llm import hard_negatives, packing, periodic_runs, piece_lattice, quality, source_mix, texts, toxicity
folder = sys.argv[2]
for job in (source_mix.mix_sources, quality.score_quality, toxicity.score_toxicity, piece_lattice.encode_documents, packing.pack_documents):
    assert job(spark, folder).count()
    job(spark, folder).write.format("noop").mode("overwrite").save()
periodic_runs.found_runs(texts.read_documents(spark, folder)).write.format("noop").mode("overwrite").save()
rows = spark.read.parquet(folder + "/embeddings.parquet")
assert hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0).count()
"""


def test_functions_reach_the_workers_by_value(tmp_path):
    root = Path(__file__).resolve().parents[2]
    around = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_ENV"))}
    around["PYTHONPATH"] = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != root)
    run = subprocess.run([sys.executable, "-c", JOB, str(root), data_dir("sf0.001"), str(tmp_path)], cwd=tmp_path, env=around, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
