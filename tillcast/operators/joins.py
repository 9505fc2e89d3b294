"""The point-in-time (as-of) join."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interval(td: dt.timedelta) -> Column:
    """A day-time interval literal for timestamp arithmetic (zone-free)."""
    secs = td.seconds + td.microseconds / 1_000_000
    return F.make_dt_interval(F.lit(td.days), F.lit(0), F.lit(0), F.lit(secs))


@dataclass(frozen=True)
class History:
    """Feature rows to look up: their time, the columns wanted and the names these get, the time to live and what breaks ties in time."""

    rows: DataFrame
    ts: str
    values: Sequence[str]
    names: Sequence[str]
    ttl: dt.timedelta
    tiebreak: Sequence[str] = ()

    def fields(self) -> list[str]:
        return list(dict.fromkeys([self.ts, *self.tiebreak, *self.values]))


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    key: str,
    spine_ts: str,
    feature_ts: str,
    values: list[str],
    ttl: dt.timedelta,
    tiebreak: list[str] | None = None,
    bucket_days: int = 1,
) -> DataFrame:
    """Point-in-time join with one history; see ``asof_histories``."""
    return asof_histories(spine, [History(features, feature_ts, values, values, ttl, tiebreak or ())], key, spine_ts, bucket_days)


def asof_histories(spine: DataFrame, histories: Sequence[History], key: str, spine_ts: str, bucket_days: int = 1) -> DataFrame:
    """Point-in-time join with several histories of one key, in one pass.

    Each spine row gets, from each history, the newest row of its key with
    ``spine_ts - ttl <= feature_ts <= spine_ts``; newest means greatest
    feature time, then greatest ``tiebreak`` columns.  The chosen row's
    ``values`` are copied whole, NULLs included (an older row never fills a
    NULL).  No candidate, a NULL key or a NULL time gives NULL values.  All
    spine columns pass through and every spine row is kept.

    Time is cut into buckets of ``bucket_days`` calendar days so that every
    group stays bounded even when one key has a long or dense history:

    1. within a (key, bucket) group, feature and spine rows are merged in time
       order and each spine row carries forward the last row of each history;
    2. a spine row without an earlier feature row in its own bucket takes the
       newest row of the key's earlier buckets, found by merging a per-bucket
       summary (one row per key and bucket) with the spine's buckets.

    There is no range join and no per-key window over raw rows, whatever the
    times to live.
    """
    spine_cols = spine.columns
    slots = [f"_row{i}" for i in range(len(histories))]

    def bucket_of(ts: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(ts)) / F.lit(bucket_days)).cast("long")

    parts = []
    for history, slot in zip(histories, slots):
        row = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(history.fields())])
        known = history.rows.where(F.col(key).isNotNull() & F.col(history.ts).isNotNull())
        parts.append(known.select(F.col(key).alias("_k"), bucket_of(F.col(history.ts)).alias("_b"), F.col(history.ts).alias("_t"), F.lit(0).alias("_side"), row.alias(slot)))
    asked = F.struct(*[F.col(c) for c in spine_cols]).alias("_sp")
    merged = spine.select(F.col(key).alias("_k"), bucket_of(F.col(spine_ts)).alias("_b"), F.col(spine_ts).alias("_t"), F.lit(1).alias("_side"), asked)
    for part in parts:
        merged = merged.unionByName(part, allowMissingColumns=True)

    # Level 1: last row of each history at or before the spine time within the bucket.
    w1 = Window.partitionBy("_k", "_b").orderBy("_t", "_side", *slots).rowsBetween(Window.unboundedPreceding, 0)
    level1 = merged.select("_k", "_b", "_side", "_sp", *[F.last(s, ignorenulls=True).over(w1).alias(f"_in{s}") for s in slots])
    level1 = level1.where(F.col("_side") == 1).drop("_side")

    # Level 2: newest row of each history in any earlier bucket of the key.
    features = parts[0]
    for part in parts[1:]:
        features = features.unionByName(part, allowMissingColumns=True)
    summary = features.groupBy("_k", "_b").agg(*[F.max(s).alias(s) for s in slots]).withColumn("_side", F.lit(1))
    wanted = spine.select(F.col(key).alias("_k"), bucket_of(F.col(spine_ts)).alias("_b")).where("_k is not null and _b is not null").distinct()
    w2 = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = wanted.withColumn("_side", F.lit(0)).unionByName(summary, allowMissingColumns=True)
    prev = both.select("_k", "_b", "_side", *[F.last(s, ignorenulls=True).over(w2).alias(f"_prev{s}") for s in slots])
    prev = prev.where(F.col("_side") == 0).drop("_side")

    joined = level1.join(prev, ["_k", "_b"], "left")
    found = []
    for history, slot in zip(histories, slots):
        chosen = F.coalesce(F.col(f"_in{slot}"), F.col(f"_prev{slot}"))
        pick = F.when(chosen["f0"] >= F.col("_sp")[spine_ts] - interval(history.ttl), chosen)
        found += [pick[f"f{history.fields().index(v)}"].alias(name) for v, name in zip(history.values, history.names)]
    return joined.select(*[F.col("_sp")[c].alias(c) for c in spine_cols], *found)
