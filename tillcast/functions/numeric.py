"""Arithmetic that yields NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as DOUBLE; NULL when either is NULL or b is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def log_bucket(x: Column) -> Column:
    """Natural log rounded half away from zero; NULL unless x is positive."""
    return F.when(x > 0, F.round(F.log(x.cast("double")), 0))


def rmspe_term(y: Column, p: Column, eps: float = 1e-6) -> Column:
    """Squared relative error ``((y - p) / (y + eps))^2`` of one prediction."""
    return F.pow((y.cast("double") - p) / (y.cast("double") + F.lit(eps)), 2)
