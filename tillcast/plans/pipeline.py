"""The message-bus side of the pipeline: publishing the tables, decoding and
checking Record messages, draining the topics into typed tables, and the
scheduled flow from topics to the feature table and the archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans import features as X
from tillcast.plans.files import archive_new_rows
from tillcast.plans.incremental import FeatureTable
from tillcast.schemas import RECORD, SPECS, STORE, TOPICS, WEATHER, TableSpec
from tillcast.sources.avro import decode_avro, encode_avro
from tillcast.sources.messages import decode_messages, encode_messages, readable, violations, with_parsed
from tillcast.sources.tables import path_exists, replace_table
from tillcast.sources.topics import publish, read_topic, stream_topic
from tillcast.streaming.ingest import ingest_stream, last_batch, read_loaded

RECORD_FIELDS = [c.name for c in RECORD.wire_columns]


def table_messages(
    record: DataFrame, store: DataFrame, weather: DataFrame, encode: Callable[[DataFrame, TableSpec, str], DataFrame] = encode_messages
) -> DataFrame:
    """Every row of the three tables as a keyless message on its topic, in JSON by default."""
    return (
        encode(record, RECORD, TOPICS["record"])
        .unionByName(encode(store, STORE, TOPICS["store"]))
        .unionByName(encode(weather, WEATHER, TOPICS["weather"]))
    )


def publish_tables(
    record: DataFrame,
    store: DataFrame,
    weather: DataFrame,
    bus_root: str,
    encode: Callable[[DataFrame, TableSpec, str], DataFrame] = encode_messages,
) -> DataFrame:
    """Publish the three tables and return the messages as stored on the bus."""
    publish(table_messages(record, store, weather, encode), bus_root)
    spark = record.sparkSession
    out = None
    for topic in TOPICS.values():
        part = read_topic(spark, bus_root, topic).select("topic", "key", "value")
        out = part if out is None else out.unionByName(part)
    return out


def publish_avro(record: DataFrame, store: DataFrame, weather: DataFrame, bus_root: str, read_root: str) -> DataFrame:
    """Publish the three tables as framed Avro messages and return them as stored.

    The messages are also read back into their fields, as one table of texts
    per topic under ``read_root``.
    """
    sent = publish_tables(record, store, weather, bus_root, encode_avro)
    for name, topic in TOPICS.items():
        fields = decode_avro(read_topic(record.sparkSession, bus_root, topic), SPECS[name])
        fields.select([c.name for c in SPECS[name].wire_columns]).write.parquet(f"{read_root}/{name}")
    return sent


def decode_records(messages: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Record-topic messages decoded into their nine wire fields as text;
    undecodable values go to the rejects table with partition and offset."""
    decoded = decode_messages(messages.where(F.col("topic") == TOPICS["record"]), RECORD)
    if rejects_path:
        decoded.where(~F.col("_ok")).select(
            "partition", "offset", readable(F.col("value")).alias("value_text")
        ).write.mode("overwrite").parquet(rejects_path)
    return decoded.where(F.col("_ok")).select("partition", "offset", "key_text", *RECORD_FIELDS)


def record_violations(messages: DataFrame) -> DataFrame:
    """One row per Record-topic message and each rule of the record table it breaks."""
    decoded = with_parsed(decode_messages(messages.where(F.col("topic") == TOPICS["record"]), RECORD), RECORD)
    return decoded.select("partition", "offset", F.explode(violations(decoded, RECORD)).alias("rule"))


def stage_deliveries(messages: DataFrame, bus_root: str) -> None:
    """Put already-delivered messages (broker layout) on the file bus."""
    from tillcast.sources.topics import append_messages

    append_messages(messages, bus_root)


QUARANTINE_SCHEMA = "topic STRING, `partition` INT, offset BIGINT, reasons ARRAY<STRING>, value_text STRING, batch BIGINT"

LOADS: dict[str, tuple[TableSpec, str | None, str | None]] = {
    "record": (RECORD, "id", "event_timestamp"),
    "store": (STORE, None, None),
    "weather": (WEATHER, None, None),
}


#: Files of the bus that a load takes at once; each still becomes bounded load batches.
FILES_AT_ONCE = 512

#: Where messages come from: the folder of a file bus, or a function that opens a stream for a topic name.
Source = str | Callable[[str], DataFrame]


def ingest_topic(spark: SparkSession, source: Source, table: str, work: str, batch_rows: int = 2000) -> DataFrame:
    """Drain one topic into its typed table under ``work``; returns the table.

    A function as ``source``, such as ``lambda t: stream_kafka(spark, servers, t)``,
    may open any stream in the broker's layout.
    Reruns on the same ``work`` folder resume from the checkpoint and load
    nothing already loaded."""
    spec, id_col, stamp_col = LOADS[table]
    topic = TOPICS[table]
    stream = stream_topic(spark, source, topic, max_files_per_trigger=FILES_AT_ONCE) if isinstance(source, str) else source(topic)
    ingest_stream(
        stream,
        spec,
        f"{work}/tables/{table}",
        f"{work}/quarantine/{table}",
        f"{work}/checkpoints/{table}",
        id_col=id_col,
        stamp_col=stamp_col,
        batch_rows=batch_rows,
    )
    return read_loaded(spark, f"{work}/tables/{table}", spec)


def quarantine_report(spark: SparkSession, source: Source, work: str) -> DataFrame:
    """Drain the three topics and count their quarantined messages per topic, rule and load batch."""
    out = spark.createDataFrame([], QUARANTINE_SCHEMA)
    for table in LOADS:
        ingest_topic(spark, source, table, work)
        path = f"{work}/quarantine/{table}"
        if path_exists(spark, path):
            out = out.unionByName(spark.read.schema(QUARANTINE_SCHEMA).parquet(path))
    rules = out.select("topic", F.explode("reasons").alias("rule"), F.col("batch").cast("long").alias("batch"))
    return rules.groupBy("topic", "rule", "batch").agg(F.count(F.lit(1)).alias("n_messages"))


def ingest_to_features(spark: SparkSession, source: Source, archive_path: str, work: str, max_writers: int = 5) -> DataFrame:
    """Drain the three topics, rebuild the feature table from the loaded tables
    (only after all loads finish), replace it, and archive the loaded facts."""
    record = ingest_topic(spark, source, "record", work)
    store = ingest_topic(spark, source, "store", work)
    weather = ingest_topic(spark, source, "weather", work)
    table = X.features_full(record, store, weather)
    written = replace_table(table, f"{work}/feature_table", max_writers)
    archive_new_rows(record, archive_path)
    return written


def refresh_features(spark: SparkSession, source: Source, archive_path: str, work: str) -> DataFrame:
    """One run of the scheduled flow that costs what the new messages cost.

    Loads what is new on the three topics, archives the new facts and brings the
    feature table up to date, all only once the loads have finished.  The table
    knows the last batch of each load that it holds.  It notes them last, so a
    run that breaks off is made up for by the next one; facts archived before
    that are not archived twice.  Returns the feature table.
    """
    tables = {name: ingest_topic(spark, source, name, work) for name in LOADS}
    loaded = {name: last_batch(spark, f"{work}/tables/{name}") for name in LOADS}
    features = FeatureTable(spark, f"{work}/features")
    had = features.loaded()
    if loaded != had or features.current() is None:
        new = {name: read_loaded(spark, f"{work}/tables/{name}", LOADS[name][0], had.get(name, -1)) for name in ("record", "store")}
        archive_new_rows(new["record"], archive_path)
        features.update(tables["record"], new["record"], tables["store"], tables["weather"], new["store"], loaded)
    return features.rows()
