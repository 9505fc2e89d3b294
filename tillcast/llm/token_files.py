"""Token counts of documents in flat token files, by a scan for separators.

A flat file holds the token ids of many documents one after another, with an
end-of-document id behind each, and no index.  The file is read as blocks.
Each block is searched for the separator at once, and running sums over the
blocks' summaries number the documents and find where the first one of each
block began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.shared import stored


def read_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20, range_blocks: int = 32) -> DataFrame:
    """``file``, ``block`` and ``data`` of all files under ``path``, in blocks of ``block_bytes``.

    Files are only listed at first.  Ranges of ``range_blocks`` blocks are then
    dealt to the tasks, and each task reads its own ranges, a block at a time,
    so a file may have any size.  The files must lie where every executor
    reaches them, in a store that pyarrow can open.
    """
    span = block_bytes * range_blocks
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = listed.select(F.col("path").alias("file"), "length").filter("length > 0")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // span + spark.sparkContext.defaultParallelism
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(span).cast("long")))
    ranges = files.select("file", "length", starts.alias("start")).repartition(tasks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = FileSystem.from_uri(quote(row["file"], safe="/:@"))
                with store.open_input_file(place) as opened:
                    for at in range(row["start"], min(row["start"] + span, row["length"]), block_bytes):
                        data = opened.read_at(min(block_bytes, row["length"] - at), at)
                        yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": pa.array([at // block_bytes], pa.int32()), "data": [data]})

    return ranges.mapInArrow(read, "file string, block int, data binary")


def count_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0), ``start`` and ``n_tokens`` of every document.

    ``blocks`` has ``file``, ``block`` (from 0 without gaps) and ``data``:
    little-endian ids of ``width`` bytes, each block a whole number of ids.
    ``start`` is the place of the document's first token in the file.
    Separators aren't counted; two in a row have an empty document between
    them.  Tokens behind the last separator are a document without an end.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for data in batch.column("data"):
                ids = np.frombuffer(data.as_buffer(), f"<u{width}")
                found.append(np.flatnonzero(ids == separator).astype(np.int32))
                sizes.append(len(ids))
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ends = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), ends], names=["file", "block", "size", "ends"])

    scanned = blocks.select("file", F.col("block").cast("int").alias("block"), "data").mapInArrow(scan, "file string, block int, size long, ends array<int>")
    scanned = stored(scanned, "separators")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scanned.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    placed = sizes.withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0))).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = placed.withColumn("open", F.coalesce(F.max(F.col("base") + F.col("last") + 1).over(earlier), F.lit(0)))
    joined = scanned.join(placed.select(F.col("file").alias("f"), F.col("block").alias("b"), "base", "first", "open"), (F.col("file") == F.col("f")) & (F.col("block") == F.col("b")))
    closed = joined.select("file", "base", "first", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("base") + F.get("ends", F.col("i") - 1) + 1)
    closed = closed.select("file", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("base") + F.col("end") - start).alias("n_tokens"))
    whole = placed.groupBy("file").agg(F.sum("size").alias("size"), F.sum("n").alias("document"), F.coalesce(F.max(F.col("base") + F.col("last") + 1), F.lit(0)).alias("start"))
    unended = whole.filter("size > start").select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"))
    return closed.union(unended)
