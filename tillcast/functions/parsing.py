"""Strict parsing of wire text into typed values, and the matching validity tests.

Wire values are text.  Empty text and a missing member both mean NULL.  A
value that is present but does not fit its column makes the message invalid;
``length_ok`` and ``typed_ok`` say whether a present value fits, and the parse
functions return the typed value (NULL when absent or invalid).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Boolean words accepted on the wire, compared trimmed and in lower case.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0")

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


# White space removed around wire values before parsing numbers and flags.
WHITESPACE = " \t\n\r\f\u000b"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def parse_int(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast(T.IntegerType()))


def parse_bool(text: Column) -> Column:
    t = F.lower(_trimmed(text))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``."""
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_decimal(text: Column, dtype: T.DecimalType) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast(dtype))


def length_ok(text: Column, max_len: int) -> Column:
    """Length in Unicode code points is within the limit."""
    return text.isNull() | (F.char_length(text) <= max_len)


def parse_typed(text: Column, dtype: T.DataType) -> Column:
    """Parse a wire value (already blank-to-NULL) into ``dtype``."""
    if isinstance(dtype, T.IntegerType):
        return parse_int(text)
    if isinstance(dtype, T.BooleanType):
        return parse_bool(text)
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype)
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def typed_ok(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return text.isNull() | parse_typed(text, dtype).isNotNull()
