"""Where jobs write their tables.

Every job writes its outputs (item table, vocabulary, postings, scores,
neighbour tables, quarantine tables, stream checkpoints) below one shared
folder.  The folder is the cluster's ``spark.checkpoint.dir``: it is read from
the session, so it is the same shared storage the cluster already uses for
checkpoints.  Each run gets a fresh sub-folder, so runs never overwrite each
other and a rerun after a failure starts clean.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PRODUCT_FOLDER = "cinesim"
#: With this setting Spark removes the shuffle files of a query as soon as the query ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a single-machine session (``local`` master) gets a
    scratch folder of its own, set as its checkpoint folder so later runs
    reuse it; any other session must name shared storage, so it raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinesim-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{PRODUCT_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block leave no shuffle files behind; otherwise those stay until the JVM collects its garbage."""
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def write_table(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages start from the written files,
    and a lost executor recomputes nothing upstream of them.  So the shuffle files
    of the write are of no more use, and a job of many tables holds those of one at a time.
    """
    with shuffles_dropped(df.sparkSession):
        df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def _exists(spark: SparkSession, path: str) -> bool:
    files, file = _located(spark, path)
    return files.exists(file)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    files, file = _located(spark, path)
    return [f.getPath().getName() for f in files.listStatus(file)] if files.exists(file) else []


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller itself has written in this run."""
    files, file = _located(spark, path)
    files.delete(file, True)


def is_finished(spark: SparkSession, place: str) -> bool:
    """Whether the table written to exactly this place is whole."""
    return _exists(spark, f"{place}/_SUCCESS")


def _finished(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where the finished table of this name lies, or else the next free place for it."""
    place, attempt = path, 1
    while _exists(spark, place):
        if is_finished(spark, place):
            return place, True
        attempt += 1
        place = f"{path}-{attempt}"
    return place, False


def is_stored(spark: SparkSession, path: str) -> bool:
    return _finished(spark, path)[1]


def stored_table(spark: SparkSession, path: str, make: Callable[[], DataFrame] | None = None, compression: str = "zstd") -> DataFrame:
    """The table at ``path`` if an earlier run finished it, else the one that ``make`` gives, written there.

    What an interrupted write left behind is neither read nor removed; the table
    then goes to the next free name, ``path-2`` and so on.
    """
    place, finished = _finished(spark, path)
    if not finished and make is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(place) if finished else write_table(make(), place, compression)
