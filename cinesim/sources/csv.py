"""Reading catalog exports that arrive as comma-separated text.

The exports quote fields with double quotes, double embedded quotes, keep
line breaks inside quoted cells (the nested JSON metadata has both), and
write null as an empty field.  They are read with a declared schema, never
inferred; a row with the wrong number of fields stops the read.

A multi-line CSV file cannot be split, so a read's parallelism is the number
of files; large exports should arrive as many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null markers applied after reading; only the empty field is null by default.
DEFAULT_NULL_MARKERS: tuple[str, ...] = ()

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_markers: Sequence[str] = DEFAULT_NULL_MARKERS,
) -> DataFrame:
    """Read a quoted, multi-line CSV export with ``schema``; cells equal to a null marker become null."""
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    if not null_markers:
        return df
    markers = list(null_markers)
    cols = [
        F.when(F.col(f.name).isin(markers), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` in the export layout: header, double quotes, nulls and empty strings as empty fields."""
    (
        df.write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
