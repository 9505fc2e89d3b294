"""Corpus preparation over the tables of a data folder: ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Each function takes the session and the folder, and returns one row per
document, vector or page.  Rows used to learn a model and rows held out to measure it
are told apart by a checksum of the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.credentials import KINDS, scan_credentials
from tillcast.llm.language import identify_language, train_languages
from tillcast.llm.lattice import near_vectors
from tillcast.llm.mixing import mix_sources
from tillcast.llm.quality import sample_labels, score_quality, train_quality
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.sharding import shard_documents
from tillcast.llm.simhash import simhash_components
from tillcast.llm.warc import read_warc, write_warc
from tillcast.llm.winnowing import contamination
from tillcast.session import new_work_dir
from tillcast.sources.tables import read_table

#: Lowest quality score of a document that is kept.
KEPT_SCORE = 0.3


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = train_languages(documents.filter(~held_out))
    return identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    return simhash_components(read_table(spark, folder, "documents"), shingle=4, distance=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in ten-word windows that benchmark items have too."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, spans, and how many look live."""
    documents = read_table(spark, folder, "documents")
    spans = scan_credentials(documents).select(F.col("doc_id").alias("of"), "found")
    rows = documents.select("doc_id").join(spans, F.col("doc_id") == F.col("of"), "left")
    rows = rows.select("doc_id", F.coalesce("found", F.array()).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "owned")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    live = F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live")
    return rows.select("doc_id", *counts[:3], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), counts[3], live)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal document counts; equal texts share a shard, and so do near copies where they can."""
    placed = shard_documents(read_table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of the documents with sources evened out to 95% of the most possible entropy.

    A token is counted for every four bytes of text.
    """
    tokens = F.ceil(F.octet_length("text") / 4)
    return mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", tokens.alias("tokens")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of learning."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = train_quality(sample_labels(documents, read_table(spark, folder, "labels"), ~held_out))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links and component of every vector, at a cosine of 0.98 within a label."""
    return near_vectors(read_table(spark, folder, "embeddings"), 0.98)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere too."""
    return remove_repeats(read_table(spark, folder, "documents"), 400).withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, equal ones as revisits, and read the records back."""
    path = new_work_dir(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "problem"
    )
