"""Headed CSV files: all-text scans, file-tagged scans and single-file sinks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quote with '"' and double it inside fields (RFC 4180), keep surrounding spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


INFERRED = ("int", "bigint", "double", "boolean", "date", "timestamp")


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, single_file: bool = True) -> None:
    """Write a headed CSV with minimal quoting, optionally in a given column order.

    ``single_file`` yields one part file; the rows are then shuffled to one
    writer (``repartition(1)``) so the stages before keep their parallelism.
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def scan_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a headed CSV with every column as text; empty cells read as ''
    (not NULL) and text such as 'NA' stays as it is."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return df.fillna("", subset=list(columns))


def scan_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Read every CSV of a folder as text, tagging each row with its ``file_name``.

    Files may have different headers.  One job finds them, and all files with
    the same header are read by one scan.  Rows are aligned by column name,
    whatever its place, with NULL where a file lacks a column.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # Lines of a block come in order, so the least number in the first block is the header's.
    lines = lines.where("file_block_start = 0").withColumn("line", F.monotonically_increasing_id())
    headers = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).orderBy("header").collect()
    if not groups:
        raise FileNotFoundError(f"no {glob} files under {folder}")
    options = {**CSV_OPTIONS, "multiLine": "true"}
    frames = []
    for group in groups:
        columns = spark.read.options(**options).csv(group["files"][0]).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        frames.append(spark.read.options(**options).schema(schema).csv(group["files"]).withColumn("file_name", F.col("_metadata.file_name")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_tagged(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``scan_headers`` with inferred types: a column's type is the first of
    ``INFERRED`` that all its values have, over all files, or text."""
    out = scan_headers(spark, folder, glob)
    texts = [c for c in out.columns if c != "file_name"]
    if not texts:
        return out
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in texts}
    misfits = [F.count_if(x.isNotNull() & x.try_cast(t).isNull()).alias(f"{i}_{t}") for i, x in enumerate(quoted.values()) for t in INFERRED]
    found = out.agg(*misfits).first()
    kinds = {c: next((t for t in INFERRED if not found[f"{i}_{t}"]), "string") for i, c in enumerate(texts)}
    return out.select(*[quoted[c].cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in out.columns])
