"""The corpus pipeline: from raw documents to even training shards.

Every stage takes the session, the documents that the stage before kept and the
folder of the other tables.  Its result is written before the next one starts,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.mixing import mix_sources
from tillcast.llm.quality import sample_labels, score_quality, train_quality
from tillcast.llm.queries import KEPT_SCORE
from tillcast.llm.sharding import shard_documents
from tillcast.llm.shared import broadcast_if_small, stored
from tillcast.llm.simhash import simhash_components
from tillcast.llm.winnowing import contamination
from tillcast.sources.tables import read_table

#: Sources are evened out up to this part of the most possible entropy.
MIX_ENTROPY = 0.87


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``; rows without an id stay."""
    gone = stored(dropped.select(F.col("doc_id").alias("_gone")).filter("_gone is not null").distinct(), "dropped")
    return docs.join(broadcast_if_small(gone, 64), docs["doc_id"] == F.col("_gone"), "left_anti")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row in ``_row``, since ids can be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _with_columns(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Numbered ``rows`` with the columns of ``found``, whose ``doc_id`` is a row's number; a row comes out as often as it is found."""
    found = broadcast_if_small(stored(found.withColumnRenamed("doc_id", "_of"), "found"), 80)
    added = [c for c in found.columns if c != "_of"]
    kept = [rows[c] for c in rows.columns if c not in ("_row", *added)]
    return rows.join(found, rows["_row"] == found["_of"]).select(*kept, *[found[c] for c in added])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(sample_labels(docs, read_table(spark, folder, "labels"), F.lit(True)))
    return score_quality(docs, model, score="_score").filter(F.col("_score") >= KEPT_SCORE).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return _without(docs, simhash_components(docs, shingle=4, distance=4).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a ten-word window with a benchmark item."""
    return _without(docs, contamination(docs, read_table(spark, folder, "benchmark")).filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out sources that outweigh the rest, and repeat smaller ones up to their weight.

    A document comes out once for each pass, numbered by ``epoch``; ``block``
    and ``place`` are its place in the training order.
    """
    rows = _numbered(docs)
    sized = rows.select(F.col("_row").alias("doc_id"), "source", F.ceil(F.octet_length("text") / 4).alias("tokens"))
    return _with_columns(rows, mix_sources(sized, entropy=MIX_ENTROPY).select("doc_id", "epoch", "block", "place"))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` (0 to 39) and ``slot``, the place in it.

    After mixing, the passes of a document spread over the shards, and slots follow the training order.
    """
    rows = _numbered(docs)
    mixed = [c for c in ("epoch", "block", "place") if c in docs.columns]
    sized = rows.select(F.col("_row").alias("doc_id"), "text", *mixed)
    repeat, order = ("epoch", ("block", "place")) if len(mixed) == 3 else (None, None)
    return _with_columns(rows, shard_documents(sized, 40, repeat, order).select("doc_id", "shard", "slot"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
