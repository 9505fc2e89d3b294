"""Structured Streaming loader: a topic into a typed table, with quarantine.

Each micro-batch is cut into load batches of bounded size, by partition and
offset.  Its messages are decoded, checked against the table's rules, stamped and
written in one step per output: valid rows to ``<table>/batch=<id>``, broken
messages with their reasons to ``<quarantine>/batch=<id>``, both in place of what
those folders held.  So many load batches are written at once.  A micro-batch
replayed after a crash rewrites the same folders, and the checkpoint records
finished ones, so a restart neither loses nor repeats a delivery.
``availableNow`` drains what is there and stops once nothing comes back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.calendar import ntz_literal
from tillcast.schemas import TableSpec
from tillcast.sources.messages import conform, decode_messages, message_id, readable, violations, with_parsed
from tillcast.sources.tables import path_exists, subfolders


#: Column and folder name of a load batch's number, and the bits below the trigger's number in it.
BATCH = "batch"
TRIGGER_BITS = 20


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def checked_batch(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decoded messages with the array of rules each breaks."""
    parsed = with_parsed(decode_messages(messages, spec), spec)
    return parsed.withColumn("_rules", violations(parsed, spec))


def typed_batch(
    messages: DataFrame,
    spec: TableSpec,
    load_time: dt.datetime,
    id_col: str | None = None,
    stamp_col: str | None = None,
    checked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split one batch of messages into typed rows and quarantined messages."""
    if checked is None:
        checked = checked_batch(messages, spec)
    extra: dict[str, Column] = {}
    if id_col:
        extra[id_col] = message_id(F.col("partition"), F.col("offset"))
    if stamp_col:
        extra[stamp_col] = ntz_literal(load_time)
    typed = conform(checked, spec)
    kept = [BATCH] if BATCH in checked.columns else []
    good = checked.where(F.size("_rules") == 0).select(
        *[extra[c.name].alias(c.name) if c.name in extra else typed[c.name] for c in spec.columns], *kept
    )
    bad = checked.where(F.size("_rules") > 0).select(
        "topic", "partition", "offset", F.col("_rules").alias("reasons"), readable(F.col("value")).alias("value_text"), *kept
    )
    return good, bad


def _load_batches(messages: DataFrame, trigger: int, batch_rows: int) -> DataFrame:
    """``messages`` with the number of their load batch, which grows from trigger to trigger.

    A load batch has the messages of ``batch_rows`` offsets of one partition.
    """
    blocks = messages.select("partition", F.floor(F.col("offset") / batch_rows).alias("block")).distinct()
    known = sorted(map(tuple, blocks.collect()))
    numbers = [(partition, block, (trigger << TRIGGER_BITS) + i) for i, (partition, block) in enumerate(known)]
    listed = messages.sparkSession.createDataFrame(numbers, f"_partition int, _block long, {BATCH} long")
    met = (F.col("partition") == F.col("_partition")) & (F.floor(F.col("offset") / batch_rows) == F.col("_block"))
    return messages.join(F.broadcast(listed), met).drop("_partition", "_block")


def _write_batches(rows: DataFrame, path: str) -> None:
    # What takes time is the number of folders, not their size, so every core gets its share of them.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.repartition(tasks, BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dealt.partitionBy(BATCH).parquet(path)


class ConstraintViolation(ValueError):
    """A batch broke a table rule while loading with ``on_error="fail"``."""


def ingest_stream(
    stream: DataFrame,
    spec: TableSpec,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    id_col: str | None = None,
    stamp_col: str | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    on_error: str = "quarantine",
    batch_rows: int = 2000,
) -> None:
    """Drain a message stream into the typed table and its quarantine, in load
    batches of the messages of at most ``batch_rows`` offsets.

    ``on_error="quarantine"`` sets broken messages aside with their reasons and
    loads the rest; ``on_error="fail"`` refuses the whole micro-batch (nothing of it
    is written, the checkpoint does not advance) and stops the query.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream bounds the micro-batch; decoding it once
        # and keeping the result serves both outputs and stops the validity
        # filter from being pushed below the JSON parse.
        checked = checked_batch(_load_batches(batch, batch_id, batch_rows), spec).persist()
        try:
            good, bad = typed_batch(batch, spec, clock(), id_col, stamp_col, checked=checked)
            if on_error == "fail":
                broken = bad.select("partition", "offset", "reasons").limit(5).collect()
                if broken:
                    raise ConstraintViolation(f"batch {batch_id} breaks table rules: {broken}")
            _write_batches(good, table_path)
            _write_batches(bad, quarantine_path)
        finally:
            checked.unpersist()

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def last_batch(spark: SparkSession, table_path: str) -> int:
    """The number of the last batch that was loaded into the table, or -1."""
    return max((int(name.partition("=")[2]) for name in subfolders(spark, table_path) if name.startswith(f"{BATCH}=")), default=-1)


def read_loaded(spark: SparkSession, table_path: str, spec: TableSpec, after: int = -1) -> DataFrame:
    """The loaded table in its column order, or only the batches behind ``after``, whose files alone are read then."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], spec.struct)
    schema = T.StructType([*spec.struct.fields, T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(schema).parquet(table_path)
    return (rows.where(F.col(BATCH) > after) if after >= 0 else rows).select(*spec.names())
