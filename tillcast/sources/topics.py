"""A message bus on files: topics as Parquet folders with the broker's column layout.

Used where no broker is reachable; the stream readers and writers take the
same DataFrames a Kafka source or sink would (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.positions import number_rows
from tillcast.sources.tables import path_exists

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topic={topic}"


def append_messages(messages: DataFrame, root: str, file_rows: int = 2000) -> None:
    """Append delivered messages (broker layout) under ``root/topic=<name>``,
    at most ``file_rows`` messages per file so that one file is one bounded
    micro-batch for a reader taking one file per trigger."""
    cols = [f.name for f in MESSAGE_SCHEMA.fields]
    (
        messages.select(*cols)
        .repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("append")
        .option("maxRecordsPerFile", file_rows)
        .partitionBy("topic")
        .parquet(root)
    )


def publish(messages: DataFrame, root: str, partitions: int = 2, file_rows: int = 2000) -> None:
    """Publish ``(topic, key, value)`` messages.

    Offsets go on after the greatest one on the bus, and messages are dealt to
    ``partitions`` by offset, so a position is never given twice.  One publisher
    at a time may write to a bus.
    """
    spark = messages.sparkSession
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(root) if path_exists(spark, root) else None
    last = stored.agg(F.max("offset")).first()[0] if stored is not None else None
    out = number_rows(messages, "offset", 0 if last is None else last + 1).withColumns(
        {
            "partition": F.pmod("offset", F.lit(partitions)).cast("int"),
            "timestamp": F.localtimestamp(),
            "timestampType": F.lit(0),
        }
    )
    append_messages(out, root, file_rows)


def _opened(spark: SparkSession, root: str, topic: str) -> str:
    """The topic's folder, made if no message has come yet."""
    path = topic_path(root, topic)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return spark.read.schema(_folder_schema()).parquet(_opened(spark, root, topic)).withColumn("topic", F.lit(topic))


def stream_topic(spark: SparkSession, root: str, topic: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Unbounded read of a topic folder from its earliest file; the query's
    checkpoint records which files were consumed (the group offset)."""
    return (
        spark.readStream.schema(_folder_schema())
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(_opened(spark, root, topic))
        .withColumn("topic", F.lit(topic))
    )


def _folder_schema() -> T.StructType:
    return T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_offsets_per_trigger: int = 2000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded read of a Kafka topic from the earliest offset, at most
    ``max_offsets_per_trigger`` messages per micro-batch; the query checkpoint
    keeps the consumed offsets.  Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_kafka(messages: DataFrame, servers: str, options: dict[str, str] | None = None) -> None:
    """Write ``(topic, key, value)`` messages to Kafka, each acknowledged by all
    in-sync replicas.  Needs the Kafka connector on the classpath."""
    writer = (
        messages.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
