"""Message codec: typed rows to keyless JSON messages and back, with the
validity rules of the typed tables.

A message has the broker layout ``(key BINARY, value BINARY, topic,
partition, offset, ...)``.  The value is a UTF-8 JSON object whose members are
all JSON strings named by the table's wire names; NULL travels as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.parsing import blank_to_null, length_ok, parse_typed
from tillcast.schemas import TableSpec

def wire_text(col: Column, dtype: T.DataType) -> Column:
    """The text a typed value travels as: integers in plain decimal, dates
    ``yyyy-MM-dd``, booleans ``'1'``/``'0'``, decimals in their shortest plain
    form, text unchanged; NULL becomes ``''``."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("1")).when(~col, F.lit("0"))
    elif isinstance(dtype, T.DecimalType):
        text = F.call_function("format_number", col, F.lit("0." + "#" * dtype.scale))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_messages(rows: DataFrame, spec: TableSpec, topic: str, key: Column | None = None) -> DataFrame:
    """One keyless (or keyed) JSON message per row: ``(topic, key, value)``."""
    payload = F.struct(*[wire_text(F.col(c.name), c.dtype).alias(c.wire) for c in spec.wire_columns])
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return rows.select(
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        F.encode(F.to_json(payload), "UTF-8").alias("value"),
    )


def readable(raw: Column) -> Column:
    """Bytes as text, with a replacement character for what is not UTF-8."""
    return F.make_valid_utf8(raw.cast("string"))


def decode_messages(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode message values under the table's wire schema.

    Adds ``key_text`` (the key as UTF-8, NULL for no key), ``_ok`` (the value
    is valid UTF-8 and one JSON object, nothing else) and one text column per wire member under the table's
    column name, exactly as sent ('' stays ''; a missing member or JSON null
    is NULL; member names match exactly; unknown members are ignored).
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    # Read as the only element of an array, so that text behind the object, which the parser skips, breaks it.
    listed = F.concat(F.lit("["), F.when(F.regexp_like(text, F.lit(r"(?s)^\s*\{.*\}\s*$")), text), F.lit("]"))
    parsed = F.from_json(listed, T.ArrayType(spec.wire_struct), {"allowSingleQuotes": "false"})
    decoded = messages.withColumns({"_list": parsed, "key_text": readable(F.col("key"))})
    decoded = decoded.withColumn("_json", F.when(F.size("_list") == 1, F.get("_list", F.lit(0)))).drop("_list")
    ok = F.col("_json").isNotNull()
    fields = {c.name: F.col("_json").getField(c.wire) for c in spec.wire_columns}
    return decoded.withColumns({"_ok": ok, **fields}).drop("_json")


PARSED = "_p_"  # prefix of the parsed (typed) wire fields


def with_parsed(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse every non-text wire field once into ``_p_<column>`` (NULL when
    absent or unparsable), for both the rule check and the typed load."""
    return decoded.withColumns(
        {
            f"{PARSED}{c.name}": parse_typed(blank_to_null(F.col(c.name)), c.dtype)
            for c in spec.wire_columns
            if not isinstance(c.dtype, T.StringType)
        }
    )


def violations(parsed: DataFrame, spec: TableSpec, rule_names: dict[str, str] | None = None) -> Column:
    """Array of the rules a decoded, parsed message breaks (empty when it fits).

    'undecodable' alone when the value is not a JSON object.  Otherwise:
    ``<col>_null`` for a NOT NULL column that is NULL or '', ``<col>_length``
    for text over its limit (code points), ``cast_<col>`` for a present value
    that does not parse as the column's type.
    """
    names = rule_names or {}
    checks = []
    for c in spec.wire_columns:
        v = blank_to_null(F.col(c.name))
        if c.not_null:
            checks.append(F.when(v.isNull(), F.lit(names.get(f"{c.name}_null", f"{c.name}_null"))))
        if c.max_len is not None:
            checks.append(F.when(~length_ok(v, c.max_len), F.lit(names.get(f"{c.name}_length", f"{c.name}_length"))))
        if not isinstance(c.dtype, T.StringType):
            bad = v.isNotNull() & F.col(f"{PARSED}{c.name}").isNull()
            checks.append(F.when(bad, F.lit(names.get(f"cast_{c.name}", f"cast_{c.name}"))))
    rules = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return F.when(F.col("_ok"), rules).otherwise(F.array(F.lit("undecodable")))


def conform(parsed: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Typed columns of a parsed batch: '' is NULL, values parsed strictly."""
    return {
        c.name: (F.col(f"{PARSED}{c.name}") if not isinstance(c.dtype, T.StringType) else blank_to_null(F.col(c.name))).alias(c.name)
        for c in spec.wire_columns
    }


def message_id(partition: Column, offset: Column) -> Column:
    """A stable row id from the delivery position: partition in the top bits,
    offset below (offsets stay under 2**40)."""
    return F.shiftleft(partition.cast("long"), 40) + offset.cast("long")
