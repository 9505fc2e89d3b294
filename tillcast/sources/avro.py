"""Avro message values framed with a schema id, in column expressions only.

A value is a zero byte, the schema id in four bytes (highest first) and the
record in Avro binary encoding.  Every field is a union of null and string:
the branch, and for a string its length in bytes and its UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.schemas import SCHEMA_IDS, TableSpec
from tillcast.sources.messages import wire_text

# Place values of the bytes of a variable-length number: seven bits each, lowest first.
PLACES = [1 << (7 * k) for k in range(5)]
FRAME_BYTES = 5


def _frame(spec: TableSpec) -> bytes:
    return b"\0" + SCHEMA_IDS[spec.name].to_bytes(4, "big")


def _length_bytes(text: Column) -> Column:
    """The text's byte length as an Avro long (doubled, since lengths are not negative)."""
    size = F.octet_length(text).cast("long") * 2
    parts = []
    for place in PLACES:
        rest = F.floor(size / place)
        digit = F.pmod(rest, F.lit(128)) + F.when(rest >= 128, 128).otherwise(0)
        byte = F.unhex(F.lpad(F.hex(digit), 2, "0"))
        parts.append(byte if place == 1 else F.when(rest > 0, byte).otherwise(F.lit(b"")))
    return F.concat(*parts)


def encode_avro(rows: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """One keyless Avro message per row: ``(topic, key, value)``; NULL travels as ''."""
    texts = [wire_text(F.col(c.name), c.dtype) for c in spec.wire_columns]
    fields = [part for t in texts for part in (F.lit(b"\x02"), _length_bytes(t), F.encode(t, "UTF-8"))]
    return rows.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.concat(F.lit(_frame(spec)), *fields).alias("value")
    )


def _byte(value: Column, at: Column) -> Column:
    return F.conv(F.hex(F.substring(value, at, F.lit(1))), 16, 10).cast("long")


def _read_length(value: Column, at: Column) -> Column:
    """The Avro long at a position: its ``size`` (halved) and ``width`` in bytes."""
    start = F.struct(F.lit(0).cast("long").alias("size"), F.lit(0).alias("width"), F.lit(True).alias("more"))

    def step(read: Column, place: Column) -> Column:
        byte = _byte(value, at + read["width"])
        longer = F.struct(
            (read["size"] + F.pmod(byte, F.lit(128)) * place).alias("size"), (read["width"] + 1).alias("width"), (byte >= 128).alias("more")
        )
        return F.when(read["more"], longer).otherwise(read)

    places = F.array(*[F.lit(p).cast("long") for p in PLACES])
    return F.aggregate(places, start, step, lambda r: F.struct((r["size"] / 2).cast("int").alias("size"), r["width"].alias("width")))


def decode_avro(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Add one text column per wire field, under the table's column names.

    All are NULL for a value that is not framed with the table's schema id.
    """
    value = F.col("value")

    def step(read: Column, _: Column) -> Column:
        at = read["at"]
        text_at = F.transform(F.array(_read_length(value, at + 1)), lambda n: F.struct(
            (at + 1 + n["width"] + n["size"]).alias("at"),
            F.concat(read["texts"], F.array(F.substring(value, at + 1 + n["width"], n["size"]).cast("string"))).alias("texts"),
        ))
        absent = F.struct((at + 1).alias("at"), F.concat(read["texts"], F.array(F.lit(None).cast("string"))).alias("texts"))
        return F.when(_byte(value, at) == 0, absent).otherwise(F.get(text_at, F.lit(0)))

    start = F.struct(F.lit(FRAME_BYTES + 1).alias("at"), F.array().cast("array<string>").alias("texts"))
    names = [c.name for c in spec.wire_columns]
    texts = F.aggregate(F.sequence(F.lit(1), F.lit(len(names))), start, step, lambda r: r["texts"])
    framed = F.substring(value, 1, FRAME_BYTES) == F.lit(_frame(spec))
    read = messages.withColumn("_texts", F.when(framed, texts))
    return read.withColumns({n: F.get("_texts", F.lit(i)) for i, n in enumerate(names)}).drop("_texts")
