"""Tables updated load by load against ones built at once, and updates that break off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillcast.operators.latest import latest_per_key
from tillcast.plans import features as X
from tillcast.plans import retail as R
from tillcast.plans import jobs
from tillcast.plans import pipeline as P
from tillcast.plans.incremental import FeatureTable
from tillcast.plans.retrieval import snapshot_store
from tillcast.sources.buckets import BucketedTable
from tillcast.sources.tables import read_replaced, read_table, replace_table


def test_updates_equal_a_full_build(spark, odd, tmp_path):
    facts, profiles, weather = R.facts(spark, odd), R.profiles(spark, odd), R.weather(spark, odd)
    # A third of the stores gets new rows, late ones among them; the others only feel them in the weather.
    is_new = (F.pmod(F.crc32("store"), F.lit(3)) == 0) & (F.pmod(F.col("id"), F.lit(4)) == 0)
    is_new = F.coalesce(is_new, F.lit(False))
    early, new = facts.where(~is_new), facts.where(is_new)
    table = FeatureTable(spark, str(tmp_path))
    table.update(early, early, profiles, weather)
    first = table.rows().toPandas()
    assert_same_rows(X.features_full(early, profiles, weather), first)
    table.update(facts, new, profiles, weather)
    assert_same_rows(X.features_full(facts, profiles, weather), table.rows().toPandas())
    latest = table.current()
    table.update(facts, new.limit(0), profiles, weather)
    assert table.current() == latest


def test_fold_writes_only_the_buckets_of_its_keys(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "feature_log")
    store = snapshot_store(spark, str(tmp_path))
    one = log.orderBy("store").first()["store"]
    first = store.fold(log.where(F.col("created") < "2020-06-01"))
    late = log.where((F.col("created") >= "2020-06-01") & (F.col("store") == one))
    second = store.fold(late)
    held = store.table.holders(second)
    assert [b for b, v in held.items() if v == second] == store.table.touched(late)
    assert len([v for v in held.values() if v == first]) == len(held) - 1
    whole = latest_per_key(log.where((F.col("created") < "2020-06-01") | (F.col("store") == one)), store.keys, store.order, store.values)
    assert_same_rows(store.current().select(*whole.columns), whole.toPandas())
    # The same batch again, and an empty one, change nothing.
    assert store.fold(late, second) == second and store.fold(late.limit(0)) == second and store.versions() == [first, second]


def _broken(rows):
    return rows.withColumn("sales", F.when(F.col("id") % 7 == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("sales")))


def test_a_write_that_breaks_off_leaves_the_old_table(spark, sf0001, tmp_path):
    rows = R.facts(spark, sf0001).select("id", "sales")
    replace_table(rows, str(tmp_path / "t"), 2, "id")
    buckets = BucketedTable(spark, str(tmp_path / "b"), ["id"], 4)
    version = buckets.write(rows, [], None, notes={"load": 3})
    with pytest.raises(Exception, match="stop"):
        replace_table(_broken(rows), str(tmp_path / "t"), 2, "id")
    with pytest.raises(Exception, match="stop"):
        buckets.write(_broken(rows), [0, 1, 2, 3], version)
    assert buckets.versions() == [version] and buckets.notes(version) == {"load": 3}
    for table in (read_replaced(spark, str(tmp_path / "t")), buckets.read(version)):
        assert_same_rows(table, rows.toPandas())
    assert replace_table(rows.where("id % 2 = 0"), str(tmp_path / "t")).count() == rows.where("id % 2 = 0").count()


def test_repeated_refreshes_equal_one_build(spark, sf0001, tmp_path, monkeypatch):
    open_columns = ("id", "event_timestamp", "dayavg_openyesterday", "lastmonth_yoy")
    whole = jobs.ingest_to_features(spark, sf0001).drop(*open_columns)
    assert_same_rows(jobs.scheduled_refresh(spark, sf0001).drop(*open_columns), whole.toPandas())

    bus, work, archive = (str(tmp_path / name) for name in ("bus", "work", "archive"))
    messages = read_table(spark, sf0001, "topic_messages")
    P.stage_deliveries(messages.where("offset % 3 = 0"), bus)
    first = P.refresh_features(spark, bus, archive, work).select("id", "event_timestamp", "sales").toPandas()
    P.stage_deliveries(messages.where("offset % 3 > 0"), bus)
    # The second run stops behind the loads and the archive; the table stays, and the next run makes up for it.
    with monkeypatch.context() as patch:
        patch.setattr(FeatureTable, "update", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            P.refresh_features(spark, bus, archive, work)
    table = FeatureTable(spark, f"{work}/features")
    assert_same_rows(table.rows().select("id", "event_timestamp", "sales"), first)
    after = P.refresh_features(spark, bus, archive, work)
    assert_same_rows(after.drop(*open_columns), whole.toPandas())
    assert set(map(tuple, first[["id", "event_timestamp"]].values)) <= set(map(tuple, after.select("id", "event_timestamp").toPandas().values))
    latest = table.current()
    P.refresh_features(spark, bus, archive, work)
    facts = spark.read.parquet(archive)
    assert table.current() == latest and facts.count() == facts.select("id").distinct().count() == after.select("id").distinct().count()
