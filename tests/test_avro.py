"""Framed Avro messages against a plain encoder, and their round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillcast.plans import pipeline as P
from tillcast.plans import retail as R
from tillcast.schemas import RECORD, SPECS, STORE
from tillcast.sources.avro import decode_avro, encode_avro
from tillcast.sources.messages import wire_text


def _plain(texts: list[str], schema_id: int) -> bytes:
    out = bytearray([0, 0, 0, 0, schema_id])
    for text in texts:
        data = text.encode()
        out.append(2)
        n = 2 * len(data)
        while n > 127:
            out.append(n % 128 + 128)
            n //= 128
        out.append(n)
        out += data
    return bytes(out)


def test_values_equal_a_plain_encoder(spark):
    # Texts made up for their lengths in bytes: around one, two and three length bytes.
    texts = ["", "a", "x" * 63, "x" * 64, "é" * 4095, "é" * 4096, " \t日本\n", "y" * 1_100_000]
    names = [c.name for c in STORE.columns]
    rows = [(t, *[None] * (len(names) - 2), t[:3]) for t in texts]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    frame = frame.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in STORE.columns])
    sent = encode_avro(frame, STORE, "Store")
    want = {_plain([t, *[""] * (len(names) - 2), t[:3]], 2) for t in texts}
    assert {bytes(r["value"]) for r in sent.collect()} == want
    back = decode_avro(sent, STORE).select("store", "storetype", "storestate").collect()
    assert {tuple(r) for r in back} == {(t, "", t[:3]) for t in texts}
    assert decode_avro(sent, RECORD).where("store is not null").count() == 0


def test_null_branch_reads_as_null(spark):
    value = bytes([0, 0, 0, 0, 1, 0, 2, 2]) + b"7" + bytes([0] * 7)
    got = decode_avro(spark.createDataFrame([(bytearray(value),)], "value binary"), RECORD).first()
    assert (got["store"], got["dayofweek"], got["stateholiday"]) == (None, "7", None)


def test_published_tables_read_back(spark, odd, tmp_path):
    tables = {"record": R.facts(spark, odd), "store": R.profiles(spark, odd), "weather": R.weather(spark, odd)}
    sent = P.publish_avro(*tables.values(), str(tmp_path / "bus"), str(tmp_path / "read"))
    assert sent.count() == sum(t.count() for t in tables.values())
    for name, table in tables.items():
        texts = table.select([wire_text(F.col(c.name), c.dtype).alias(c.name) for c in SPECS[name].wire_columns])
        assert_same_rows(spark.read.parquet(str(tmp_path / "read" / name)), texts.toPandas())
