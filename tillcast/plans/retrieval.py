"""Feature retrieval over the feature log: entity spine, point-in-time lookup,
batch-scoring latest values, versioned snapshots and request-time columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import ntz_literal
from tillcast.operators.joins import asof_join, interval
from tillcast.operators.latest import SnapshotStore, latest_per_key, with_request_columns
from tillcast.schemas import FEATURE_LOG_VALUES

# Time to live of the store feature view: a feature row older than this
# (relative to the lookup time) is expired.
FEATURE_TTL = dt.timedelta(days=7000)
KEY = "store"
TS = "event_timestamp"
CREATED = "created"
VALUES = list(FEATURE_LOG_VALUES)
REQUEST_COLUMNS = ["request_id", "store", "event_timestamp", "val_to_add", "val_to_add_2"]


def entity_spine(log: DataFrame, keys: tuple[str, ...] = (KEY,), ts: str = TS) -> DataFrame:
    """Distinct (key, time) pairs of the feature history."""
    return log.select(*keys, ts).distinct()


def feature_asof_lookup(requests: DataFrame, log: DataFrame, ttl: dt.timedelta = FEATURE_TTL) -> DataFrame:
    """Each request with the store's newest logged values at or before its time."""
    return asof_join(
        requests.select(*REQUEST_COLUMNS),
        log,
        key=KEY,
        spine_ts=TS,
        feature_ts=TS,
        values=VALUES,
        ttl=ttl,
        tiebreak=[CREATED],
    )


def latest_store_features(log: DataFrame, as_of: dt.datetime, ttl: dt.timedelta = FEATURE_TTL) -> DataFrame:
    """Newest unexpired values per store as of one instant (batch scoring)."""
    at = ntz_literal(as_of)
    live = log.where((F.col(TS) <= at) & (F.col(TS) >= at - interval(ttl)))
    return latest_per_key(live, [KEY], [TS, CREATED], VALUES)


def feature_snapshot(log: DataFrame) -> DataFrame:
    """The latest-per-store snapshot over the whole log."""
    return latest_per_key(log, [KEY], [TS, CREATED], VALUES)


def snapshot_lookup(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current snapshot values for the requested stores, request values passed through."""
    req = requests.select("request_id", KEY, "val_to_add", "val_to_add_2")
    return req.join(snapshot.select(KEY, *VALUES), KEY, "left").select(
        "request_id", KEY, "val_to_add", "val_to_add_2", *VALUES
    )


def snapshot_store(spark, root: str) -> SnapshotStore:
    return SnapshotStore(spark, root, [KEY], [TS, CREATED], VALUES)


def on_demand_features(looked_up: DataFrame) -> DataFrame:
    """Request-time columns after a lookup: stored values shifted by the
    request's values (NULL when either part is NULL)."""
    return with_request_columns(
        looked_up,
        {
            "prevquarter_sales_plus_val1": F.col("prevquarter_sales") + F.col("val_to_add").cast("double"),
            "prevquarter_sales_plus_val2": F.col("prevquarter_sales") + F.col("val_to_add_2").cast("double"),
            "shopavg_open_plus_val1": F.col("shopavg_open") + F.col("val_to_add").cast("double"),
        },
    )
