"""Newest row per key, and a versioned latest-per-key snapshot folded incrementally."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.calendar import ntz_literal
from tillcast.sources.buckets import BucketedTable
from tillcast.sources.tables import path_exists


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """For each key, the row with the greatest ``order`` columns, values copied
    whole (NULLs included).

    ``max`` over a struct led by the order columns is a partial aggregation:
    each task keeps one candidate per key before the shuffle, so a key with a
    huge history costs no more than any other.  Exact repeats collapse; for
    different rows that tie on ``order`` the remaining fields decide, so the
    choice is deterministic.
    """
    fields = list(dict.fromkeys([*order, *values]))
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    best = df.where(present).groupBy(*keys).agg(F.max(row).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def with_request_columns(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Add columns computed at request time from looked-up features and request values."""
    return df.withColumns(dict(derived))


class SnapshotStore:
    """A latest-per-key table in key buckets, kept as numbered versions.

    Each fold merges new rows into the buckets that they fall in and shares all
    others with the version before, so it costs what those buckets cost.  A run
    log (``_runs``) records each run's end time and the newest ``created`` it
    consumed, so the next run knows which rows are new.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str], values: list[str], buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.order, self.values = keys, order, values
        self.table = BucketedTable(spark, self.root, keys, buckets)

    def versions(self) -> list[int]:
        return self.table.versions()

    def read(self, version: int) -> DataFrame:
        return self.table.read(version)

    def current(self) -> DataFrame | None:
        vs = self.versions()
        return self.read(vs[-1]) if vs else None

    def fold(self, rows: DataFrame, version: int | None = None) -> int:
        """Merge ``rows`` into the newest snapshot, or into the newest before
        ``version``, and return the number of the version that holds them.

        A ``version`` that is there already holds its rows and stays as it is.
        """
        vs = self.versions()
        if version in vs:
            return version
        before = max((v for v in vs if version is None or v < version), default=None)
        new = rows.select(*self.keys, *dict.fromkeys([*self.order, *self.values]))
        touched = self.table.touched(new)
        if before is not None and not touched:
            return before
        if before is not None:
            new = new.unionByName(self.table.read(before, touched))
        return self.table.write(latest_per_key(new, self.keys, self.order, self.values), touched, before, version)

    def runs(self) -> DataFrame | None:
        path = f"{self.root}/_runs"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def run_incremental(self, log: DataFrame, ts: str, created: str, end) -> int:
        """Fold the log rows that are new since the last run, up to ``end``.

        New rows are those with ``ts`` after the previous end, or written
        (``created``) at or after the newest write the previous run consumed; with
        ``ts <= end`` in both cases.  Rows folded twice change nothing.  Folding is associative, so the snapshot
        equals a rebuild over every row with ``ts <= end``.
        """
        end_lit = ntz_literal(end)
        runs = self.runs()
        upto = log.where(F.col(ts) <= end_lit)
        if runs is not None:
            last = runs.orderBy(F.col("version").desc()).limit(1).collect()[0]
            prev_end, prev_created = last["end"], last["created_max"]
            cond = F.col(ts) > ntz_literal(prev_end)
            if prev_created is not None:
                cond = cond | (F.col(created) >= ntz_literal(prev_created))
            upto = upto.where(cond)
        created_max = upto.agg(F.max(created)).collect()[0][0]
        if runs is not None and created_max is not None and last["created_max"] is not None:
            created_max = max(created_max, last["created_max"])
        elif runs is not None and created_max is None:
            created_max = last["created_max"]
        version = self.fold(upto)
        record = self.spark.createDataFrame(
            [(version, end, created_max)], "version INT, `end` TIMESTAMP_NTZ, created_max TIMESTAMP_NTZ"
        )
        record.write.mode("append").parquet(f"{self.root}/_runs")
        return version
