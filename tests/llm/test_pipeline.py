"""Laws of the corpus pipeline's stages on rows made up for the test."""

from __future__ import annotations

from collections import Counter
from math import log2

import corpus_pipeline


def test_sharding_keeps_rows_with_missing_and_repeated_ids(spark):
    rows = [(None if i < 5 else i // 3, f"text {i}") for i in range(200)]
    got = corpus_pipeline.assign_shards(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(rows)
    assert set(Counter(r["shard"] for r in got).values()) == {5}


def test_passes_spread_and_slots_follow_the_mix(spark):
    rows = [(i, f"text {i}", epoch, (i * 7 + epoch) % 5, i * 4 + epoch) for i in range(200) for epoch in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, epoch int, block int, place long")
    got = corpus_pipeline.assign_shards(spark, docs, "").collect()
    shards, places = {}, {}
    for r in got:
        shards.setdefault(r["doc_id"], set()).add(r["shard"])
        places.setdefault(r["shard"], []).append((r["slot"], (r["block"], r["place"])))
    assert sum(len(s) > 1 for s in shards.values()) > 190
    for held in places.values():
        order = [at for _, at in sorted(held)]
        assert len(held) == 20 and order == sorted(order)


def test_mixing_reaches_its_weights(spark):
    rows = [(None if i < 5 else i // 2, "small" if i % 10 == 0 else "big", f"{i:08d}" * 10) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    share = sum(r["source"] == "big" for r in got) / len(got)
    entropy = -share * log2(share) - (1 - share) * log2(1 - share)
    assert abs(entropy - corpus_pipeline.MIX_ENTROPY) < 0.01 and abs(len(got) - len(rows)) <= 2
    assert {(r["doc_id"], r["source"], r["text"]) for r in got} <= set(rows)
    assert {r["text"] for r in got if r["source"] == "small"} == {t for _, s, t in rows if s == "small"}
    assert max(Counter((r["text"], r["epoch"]) for r in got).values()) == 1


def test_near_copies_leave_one_document(spark):
    # Made-up texts: three near copies, two equal short ones and one of its own; two rows have no id.
    base = [f"word{i}" for i in range(300)]
    texts = [(3, " ".join(base)), (1, " ".join([*base[:299], "last"])), (None, " ".join(base)), (7, "a short text"), (5, "a short text"), (9, "something else entirely"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, extra string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [1, 5, 9]


def test_documents_with_benchmark_windows_go(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"before {item} behind"), (2, "one two three four five six seven eight nine"), (3, None), (None, "clean"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[1:])


def test_quality_keeps_rows_as_they_are(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, odd)
    assert kept.columns == docs.columns
    rest = Counter(docs.collect()) - Counter(kept.collect())
    assert kept.exceptAll(docs).count() == 0 and 0 < rest.total() < docs.count() / 2


def test_every_stage_takes_an_empty_table(spark, odd):
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0, name
