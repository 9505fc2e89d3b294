"""Steps that must cost no more than their input grows: capped writes, numbering and wide joins."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillcast.operators.daily import frame_medians
from tillcast.plans import features as X
from tillcast.plans import jobs
from tillcast.plans.incremental import _added
from tillcast.plans.known import features_as_known
from tillcast.plans.pipeline import ingest_topic
from tillcast.schemas import TOPICS
from tillcast.sources.tables import replace_table, write_in_turns
from tillcast.sources.topics import publish
from tillcast.streaming.ingest import BATCH, TRIGGER_BITS, _write_batches, last_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _facts(spark):
    """Made-up facts: two stores, 40 days each, and one undated row."""
    days = spark.range(80).select(
        "id",
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("store"),
        F.when(F.col("id") != 79, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / 2).cast("int"))).alias("date"),
    )
    given = {"sales": F.col("id").cast("int"), "customers": F.lit(3), "open": F.lit(True), "promo": F.col("id") % 3 == 0}
    return days.withColumns({**given, "schoolholiday": F.lit(False), "stateholiday": F.lit("0")})


def test_a_capped_write_takes_turns(spark, tmp_path):
    rows = spark.range(1000).repartition(6)
    write_in_turns(rows, str(tmp_path / "t"), 2, writer_bytes=1000)
    files = [f for f in os.listdir(tmp_path / "t") if f.endswith(".parquet")]
    assert len(files) > 2 and os.path.exists(tmp_path / "t" / "_SUCCESS")
    assert_same_rows(spark.read.parquet(str(tmp_path / "t")), rows.toPandas())
    small = replace_table(rows, str(tmp_path / "small"), 2)
    assert len(small.inputFiles()) <= 2 and small.count() == 1000
    assert replace_table(rows.limit(0), str(tmp_path / "none"), 2).count() == 0


def test_store_columns_reach_rows_without_a_shuffle(spark):
    schema = "store STRING, " + ", ".join(f"{c} STRING" for c in X.PROFILE_COLUMNS)
    profiles = spark.createDataFrame([("a", *"x" * len(X.PROFILE_COLUMNS))], schema)
    facts = _facts(spark)
    rollup = X.store_day_rollup(facts)
    table = X._with_store_columns(facts, X.daily_series(facts, rollup), ["n_rows"], X.sales_profile_from_rollup(rollup), profiles)
    assert _plan(table.select("prop_open", "storetype")).count("BroadcastHashJoin") >= 1
    assert table.count() == 80 and table.where("storetype = 'x'").count() == 40
    undated = table.where("date is null").first()
    assert undated["n_rows"] is None and undated["prop_open"] == 1.0


def test_days_without_new_facts_stay_out_of_the_shuffle(spark):
    facts = _facts(spark)
    old, new = X.flagship_rollup(facts.where("id < 70")), X.flagship_rollup(facts.where("id >= 70"))
    added = _added(old, new)
    assert_same_rows(X.flagship_rollup(facts).select(*added.columns), added.toPandas())
    assert "LeftAnti" in _plan(added)


def test_medians_slide_with_their_frame():
    day, value = [1, 1, 2, 4, 9], [5.0, 1.0, 3.0, 8.0, 2.0]
    assert frame_medians(day, value, [1, 2, 3, 4, 5, 9, 20], 3) == [None, 3.0, 3.0, 3.0, 5.5, None, None]


def test_known_sums_change_and_run_without_a_shuffle_between(spark):
    loaded = _facts(spark).withColumn("event_timestamp", F.date_add("date", 1).cast("timestamp_ntz"))
    plan = _plan(features_as_known(loaded))
    assert "Exchange" not in plan[plan.index("Window") : plan.index("Generate")]


def test_small_load_batches_are_written_by_several_tasks(spark, tmp_path):
    _write_batches(spark.range(400).withColumn(BATCH, F.col("id") % 40), str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    assert rows.count() == 400 and len(rows.inputFiles()) == 40
    tasks = {os.path.basename(name).split("-")[1] for name in rows.inputFiles()}
    assert len(tasks) > 1 or spark.sparkContext.defaultParallelism == 1


def test_a_load_takes_many_small_files_at_once(spark, tmp_path):
    # Made-up broken messages, one a file.
    broken = F.lit("{").cast("binary").alias("value")
    sent = spark.range(100).select(F.lit(TOPICS["weather"]).alias("topic"), F.lit(None).cast("binary").alias("key"), broken)
    publish(sent, str(tmp_path / "bus"), file_rows=1)
    assert ingest_topic(spark, str(tmp_path / "bus"), "weather", str(tmp_path)).count() == 0
    assert 0 <= last_batch(spark, str(tmp_path / "quarantine/weather")) < 1 << TRIGGER_BITS


def test_small_files_of_pushed_features_are_folded_together(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/feature_log.parquet")
    log.repartition(5).write.parquet(str(tmp_path / "feature_log.parquet"))
    snapshot = jobs.feature_push_stream(spark, str(tmp_path))
    assert snapshot.count() == log.select("store").distinct().count()
    assert {part for name in snapshot.inputFiles() for part in name.split("/") if part[:2] == "v0"} == {"v00000001"}
