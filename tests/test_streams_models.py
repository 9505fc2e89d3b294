"""Restart safety of the streaming loaders, split stability and model laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillcast.plans import pipeline as P
from tillcast.plans import retrieval as Q
from tillcast.sources.tables import read_table
from tillcast.streaming.push import push_features


def test_ingest_restart_adds_nothing(spark, sf0001, tmp_path):
    bus, work = str(tmp_path / "bus"), str(tmp_path / "work")
    P.stage_deliveries(read_table(spark, sf0001, "topic_messages"), bus)
    first = P.ingest_topic(spark, bus, "record", work, batch_rows=100).select("id").collect()
    again = P.ingest_topic(spark, bus, "record", work, batch_rows=100).select("id").collect()
    ids = sorted(r["id"] for r in first)
    assert ids == sorted(r["id"] for r in again)
    assert len(ids) == len(set(ids))
    quarantined = spark.read.parquet(f"{work}/quarantine/record").count()
    both = [spark.read.parquet(f"{work}/{kind}/record").groupBy("batch").count() for kind in ("tables", "quarantine")]
    sizes = both[0].union(both[1]).groupBy("batch").agg(F.sum("count").alias("n")).collect()
    assert len(sizes) > 1 and max(r["n"] for r in sizes) <= 100
    records = read_table(spark, sf0001, "topic_messages").where(F.col("topic") == "Record").count()
    assert len(ids) + quarantined == records


def test_ingest_loads_only_new_deliveries(spark, sf0001, tmp_path):
    bus, work = str(tmp_path / "bus"), str(tmp_path / "work")
    msgs = read_table(spark, sf0001, "topic_messages").where(F.col("topic") == "Store")
    early, late = msgs.where(F.col("offset") % 2 == 0), msgs.where(F.col("offset") % 2 == 1)
    P.stage_deliveries(early, bus)
    n1 = P.ingest_topic(spark, bus, "store", work).count()
    P.stage_deliveries(late, bus)
    n2 = P.ingest_topic(spark, bus, "store", work).count()
    full = P.ingest_topic(spark, bus, "store", str(tmp_path / "fresh")).count()
    assert n1 <= n2 == full


def test_push_stream_restart(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "feature_log")
    src = str(tmp_path / "src")
    log.repartition(3).write.parquet(src)
    work = str(tmp_path / "push")
    store = Q.snapshot_store(spark, f"{work}/snapshot")
    for _ in range(2):
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(src)
        push_features(stream, f"{work}/history", store, f"{work}/cp")
    assert spark.read.parquet(f"{work}/history").count() == log.count()
    want = {tuple(r) for r in Q.feature_snapshot(log).collect()}
    assert {tuple(r) for r in store.current().collect()} == want
    assert len(store.versions()) == 3
