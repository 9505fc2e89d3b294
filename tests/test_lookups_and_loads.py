"""Feature references, key rules, file loads and model choice on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillcast.plans import retail as R
from tillcast.plans.catalog import STORE_CATALOG, FeatureCatalog
from tillcast.plans.retrieval import feature_snapshot
from tillcast.sources.csv import scan_headers
from tillcast.sources.tables import read_table


def test_a_set_equals_its_list_and_each_view_alone(spark, sf0001):
    requests = read_table(spark, sf0001, "feature_requests")
    tables = {"store_stats": read_table(spark, sf0001, "feature_log"), "daily_facts": R.facts(spark, sf0001)}
    listed = STORE_CATALOG.sets["store_activity"]
    both = STORE_CATALOG.lookup(requests, tables, "store_activity", "event_timestamp")
    found = both.toPandas()
    assert_same_rows(STORE_CATALOG.lookup(requests, tables, listed, "event_timestamp"), found)
    for view in tables:
        own = [f for f in listed if f.startswith(view)]
        alone = STORE_CATALOG.lookup(requests, tables, own, "event_timestamp")
        assert_same_rows(alone, found[alone.columns])
    # One window over each level serves both views.
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2


def test_current_features_are_the_snapshot(spark, sf0001):
    log, requests = read_table(spark, sf0001, "feature_log"), read_table(spark, sf0001, "feature_requests").select("request_id", "store")
    snapshot = feature_snapshot(log)
    asked = ["store_stats:promo", "store_stats:shopavg_open"]
    got = STORE_CATALOG.current(requests, {"store_stats": log}, asked)
    want = requests.join(snapshot, "store", "left").select("request_id", "store", F.col("promo").alias("store_stats__promo"), F.col("shopavg_open").alias("store_stats__shopavg_open"))
    assert_same_rows(got, want.toPandas())
    assert_same_rows(STORE_CATALOG.current(requests, {"store_stats": snapshot}, asked), want.toPandas())


@pytest.mark.parametrize("features", ["no_set", ["no_view:promo"], ["store_stats:sales"], ["promo"]])
def test_unknown_names_are_refused(features):
    with pytest.raises(KeyError, match="no feature|no field"):
        STORE_CATALOG.resolve(features)
    if not isinstance(features, str):
        with pytest.raises(KeyError):
            FeatureCatalog(STORE_CATALOG.views.values(), {"mine": features})


def _write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_files_with_equal_headers_share_a_scan(spark, tmp_path):
    for i in range(20):
        _write(tmp_path, f"{i}.csv", *(("a,b", f'{i},"x, ""y""\nz"') if i % 2 else ("b,c", f" é ,{i}")))
    got = scan_headers(spark, str(tmp_path))
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 2
    rows = {r["file_name"]: (r["a"], r["b"], r["c"]) for r in got.collect()}
    assert rows == {f"{i}.csv": (str(i), 'x, "y"\nz', None) if i % 2 else (None, " é ", str(i)) for i in range(20)}
    with pytest.raises(FileNotFoundError):
        scan_headers(spark, str(tmp_path), "*.tsv")


TRIALS = "trial INT, learning_rate DOUBLE, max_depth INT, num_round INT, rmspe DOUBLE, status STRING"
