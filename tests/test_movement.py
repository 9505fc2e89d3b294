"""Laws of messages, topics, databases and snapshots on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillcast.plans import pipeline as P
from tillcast.plans.retrieval import snapshot_store
from tillcast.schemas import RECORD
from tillcast.sources.csv import scan_tagged
from tillcast.sources.messages import decode_messages
from tillcast.sources.topics import MESSAGE_SCHEMA, append_messages, publish, read_topic

# Deliberately broken payloads, and two good ones.
BROKEN = [b"\xff\xfe", b"{'store':'1'}", b'{"store":"2"} trailing', b'["store"]', b"null", b"", b'{"store":"3"', b'{"store":"4"},{"store":"5"}', b'{"store":"\xc3"}', None]
GOOD = [b'{"store":"6","sales":"5"}', ' {"store":"é"}\n'.encode()]


def _messages(spark, topic="Record"):
    when = dt.datetime(2021, 8, 1)
    rows = [(None, None if v is None else bytearray(v), topic, i % 2, i, when, 0) for i, v in enumerate([*BROKEN, *GOOD])]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoder_rejects_all_but_one_object(spark):
    rows = decode_messages(_messages(spark), RECORD).where("_ok").select("store", "sales").collect()
    assert sorted(map(tuple, rows)) == [("6", "5"), ("é", None)]


def test_broken_messages_are_quarantined_by_a_running_load(spark, tmp_path):
    append_messages(_messages(spark), str(tmp_path / "bus"))
    report = P.quarantine_report(spark, str(tmp_path / "bus"), str(tmp_path / "work")).collect()
    assert {(r["topic"], r["rule"]) for r in report} == {("Record", "undecodable")}
    # Each partition has a load batch of its own.
    assert len({r["batch"] for r in report}) == 2 and sum(r["n_messages"] for r in report) == len(BROKEN)
    # The Store and Weather topics have no message, so their tables are empty.
    assert P.ingest_topic(spark, str(tmp_path / "bus"), "store", str(tmp_path / "work")).count() == 0
    again = P.ingest_topic(spark, lambda topic: P.stream_topic(spark, str(tmp_path / "bus"), topic), "record", str(tmp_path / "work"))
    assert again.count() == len(GOOD)


def test_two_publishes_share_no_position(spark, tmp_path):
    rows = spark.range(50).repartition(7).select(F.lit("Store").alias("topic"), F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"))
    for _ in range(2):
        publish(rows, str(tmp_path))
    got = read_topic(spark, str(tmp_path), "Store").select("partition", "offset").collect()
    assert len({tuple(r) for r in got}) == 100 and max(r["offset"] for r in got) == 99


def test_row_tied_with_the_last_write_reaches_the_snapshot(spark, tmp_path):
    store = snapshot_store(spark, str(tmp_path))
    columns = "store string, event_timestamp timestamp_ntz, created timestamp_ntz, " + ", ".join(f"{c} double" for c in store.values)
    t = [dt.datetime(2021, 7, d) for d in (1, 2, 3, 4)]
    blank = [0.0] * len(store.values)
    first = [("a", t[1], t[2], *blank)]
    for rows in (first, [*first, ("b", t[0], t[2], *blank)]):
        version = store.run_incremental(spark.createDataFrame(rows, columns), "event_timestamp", "created", t[3])
    assert {r["store"] for r in store.read(version).collect()} == {"a", "b"}


def test_types_are_inferred_over_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2.5\n")
    (tmp_path / "b.csv").write_text("x,z\nNA,2020-01-02\n")
    got = scan_tagged(spark, str(tmp_path))
    assert dict(got.dtypes) == {"x": "string", "y": "double", "z": "date", "file_name": "string"}
