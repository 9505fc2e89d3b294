"""Versioned Parquet tables in key buckets.

A version is a list that names, for each bucket, the version whose files hold
it.  An update writes only the buckets that it changes.  The list is written
last, so readers see whole versions only, and an update that breaks off leaves
the table as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources.tables import subfolders, version_path, whole_versions

BUCKET = "_bucket"


class BucketedTable:
    """Rows are dealt to ``buckets`` by a hash of ``keys``; the number can't change later.  One job at a time may write."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 32):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), keys, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def versions(self) -> list[int]:
        return whole_versions(self.spark, f"{self.root}/versions")

    def _listed(self, version: int) -> dict:
        return json.loads(self.spark.read.text(version_path(f"{self.root}/versions", version)).first()[0])

    def notes(self, version: int) -> dict:
        """What ``write`` was told to note with the version."""
        return self._listed(version)["notes"]

    def holders(self, version: int) -> dict[int, int]:
        """For each bucket that has rows, the version whose files hold it."""
        return {int(bucket): held for bucket, held in self._listed(version)["buckets"].items()}

    def read(self, version: int, buckets: list[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its buckets."""
        listed = self._listed(version)
        schema = T.StructType.fromJson(listed["schema"])
        held = {int(b): v for b, v in listed["buckets"].items() if buckets is None or int(b) in buckets}
        paths = [f"{version_path(f'{self.root}/data', v)}/{BUCKET}={b}" for b, v in held.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, replaced: list[int], before: int | None, version: int | None = None, notes: dict | None = None, shuffle: bool = True) -> int:
        """Write the next version: ``rows`` in place of the buckets ``replaced``, all others from ``before``.

        ``rows`` may fall in those buckets only.  Without ``shuffle`` every task
        writes its own files: more and smaller ones, but large tables needn't
        cross the network once more.
        """
        version = version or max(self.versions(), default=0) + 1
        data = version_path(f"{self.root}/data", version)
        dealt = rows.withColumn(BUCKET, self.bucket())
        if shuffle:
            # Adaptive execution then splits a bucket with very many rows over several tasks.
            dealt = dealt.hint("rebalance", F.col(BUCKET))
        dealt.write.mode("overwrite").option("compression", "zstd").partitionBy(BUCKET).parquet(data)
        held = {} if before is None else {b: v for b, v in self.holders(before).items() if b not in replaced}
        held |= {int(name.partition("=")[2]): version for name in subfolders(self.spark, data) if name.startswith(f"{BUCKET}=")}
        listed = json.dumps({"schema": json.loads(rows.schema.json()), "buckets": held, "notes": notes or {}})
        self.spark.createDataFrame([(listed,)], "value string").coalesce(1).write.mode("overwrite").text(version_path(f"{self.root}/versions", version))
        return version
