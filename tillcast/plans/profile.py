"""A profile of every field of a feature view, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.plans.view import STORE_VIEW, FeatureView


def view_profile(rows: DataFrame, view: FeatureView = STORE_VIEW) -> DataFrame:
    """One row per month of the load time and field, to spot gaps and drift.

    Number fields have ``minimum``, ``mean``, ``maximum`` and ``deviation``
    (population), text fields ``n_texts``, the number of distinct texts.  All
    months take one pass over the rows, and the texts another.
    """
    month = F.trunc(F.col(view.ts_col).cast("date"), "month").alias("loaded")
    texts = [n for n, t in view.fields if isinstance(t, T.StringType)]
    numbers = [n for n, _ in view.fields if n not in texts]
    sums: list[Column] = [F.count(F.lit(1)).alias("n_rows"), *[F.count(n).alias(f"{n}_n") for n, _ in view.fields]]
    for n in numbers:
        value = F.col(n).cast("double")
        sums += [F.min(value).alias(f"{n}_min"), F.avg(value).alias(f"{n}_avg"), F.max(value).alias(f"{n}_max"), F.stddev_pop(value).alias(f"{n}_dev")]
    months = rows.select(month, *[n for n, _ in view.fields]).groupBy("loaded").agg(*sums)

    def field(name: str) -> Column:
        figures = [F.col(f"{name}_{s}") if name in numbers else F.lit(None).cast("double") for s in ("min", "avg", "max", "dev")]
        named = [f.alias(a) for f, a in zip(figures, ("minimum", "mean", "maximum", "deviation"))]
        return F.struct(F.lit(name).alias("field"), (F.col("n_rows") - F.col(f"{name}_n")).alias("n_null"), *named)

    profile = months.select(F.col("loaded").alias("month"), "n_rows", F.explode(F.array(*[field(n) for n, _ in view.fields])).alias("f")).select("month", "n_rows", "f.*")
    told = rows.select(month, F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in texts])).alias("t"))
    told = told.where("t.value is not null").select("loaded", "t.*").distinct().groupBy(F.col("loaded").alias("_month"), F.col("field").alias("_field"))
    told = told.agg(F.count(F.lit(1)).alias("n_texts"))
    joined = profile.join(told, F.col("month").eqNullSafe(F.col("_month")) & (F.col("field") == F.col("_field")), "left")
    n_texts = F.when(F.col("field").isin(*texts), F.coalesce("n_texts", F.lit(0))).alias("n_texts")
    return joined.select("month", "field", "n_rows", "n_null", n_texts, "minimum", "mean", "maximum", F.round("deviation", 6).alias("deviation"))
