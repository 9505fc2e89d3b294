"""0/1 encodings of the daily open, promotion and holiday values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# State-holiday codes that count as a holiday by default: only the code 't'.
DEFAULT_HOLIDAY_CODES = ("t",)


def flag(predicate: Column) -> Column:
    """1 when the predicate is true; false and NULL give 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def code_flag(code: Column, true_values: Iterable[str] = DEFAULT_HOLIDAY_CODES) -> Column:
    """1 when the code is exactly one of ``true_values``; anything else, NULL included, 0."""
    return flag(code.isin(list(true_values)))


def either_flag(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def closure_flag(open_flag: Column) -> Column:
    """1 when not open; an unknown open value already encodes as closed."""
    return F.lit(1) - open_flag


def daily_flag_columns(
    open_col: str = "open",
    promo_col: str = "promo",
    school_col: str = "schoolholiday",
    state_col: str = "stateholiday",
    true_values: Iterable[str] = DEFAULT_HOLIDAY_CODES,
) -> dict[str, Column]:
    open_flag = flag(F.col(open_col))
    school = flag(F.col(school_col))
    state = code_flag(F.col(state_col), true_values)
    return {
        "open_flag": open_flag,
        "promo_flag": flag(F.col(promo_col)),
        "schoolholiday_flag": school,
        "stateholiday_flag": state,
        "holiday_flag": either_flag(school, state),
        "closurefeat": closure_flag(open_flag),
    }
