"""Store features from only those facts that had been loaded when a day began.

A fact of day ``x`` that was loaded on day ``m`` is known from the day after the
later of the two, and stays in a window of ``w`` days until ``x + w``.  So it
adds to running sums on the first of these days and leaves them after the last.
Facts are first summed up per store, day and day of becoming known.  Only these
sums are dealt by store, and each store's changes are made, added up and sorted
where its sums are, however many facts it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import epoch_day
from tillcast.plans.retail import DATE, ID, KEY

SPANS = (90, 365)
SUMS = ["rows", "open", "promo_sum", "promo_n", *[f"{kind}_{n}" for n in SPANS for kind in ("sum", "n")]]


def features_as_known(fact_rows: DataFrame) -> DataFrame:
    """Per fact row, features of the store's earlier facts that were loaded before its day.

    A fact without a load time is never known.  A row without a date gets NULLs,
    and one without earlier known facts has ``known_rows`` 0.
    """
    day = epoch_day(F.col(DATE))
    loaded = epoch_day(F.to_date("event_timestamp"))
    known_from = F.when(loaded.isNotNull(), F.greatest(day, loaded) + 1)
    facts = fact_rows.where(F.col(DATE).isNotNull()).select(KEY, day.alias("x"), known_from.alias("from"), F.col("sales").cast("long").alias("sales"), "open", "promo")
    sums = {"rows": F.count(F.lit(1)), "open": F.count_if("open"), "sum": F.sum("sales"), "n": F.count("sales")}
    sums |= {"promo_sum": F.sum(F.when(F.col("promo"), F.col("sales"))), "promo_n": F.count(F.when(F.col("promo"), F.col("sales")))}
    daily = facts.groupBy(KEY, "x", "from").agg(*[F.coalesce(c, F.lit(0)).alias(s) for s, c in sums.items()]).repartition(KEY)

    def event(at: Column, latest: Column = F.lit(None), asked: bool = False, **sums: Column) -> Column:
        added = [sums.get(s, F.lit(0)).cast("long").alias(s) for s in SUMS]
        return F.struct(at.cast("int").alias("at"), latest.cast("int").alias("latest"), F.lit(asked).alias("asked"), *added)

    enters: dict[str, Column] = {s: F.col(s) for s in ("rows", "open", "promo_sum", "promo_n")}
    leaves = []
    for n in SPANS:
        # A fact loaded later than that never stands in the window.
        ever = F.col("from") <= F.col("x") + n
        enters |= {f"sum_{n}": F.when(ever, F.col("sum")).otherwise(0), f"n_{n}": F.when(ever, F.col("n")).otherwise(0)}
        leaves.append(event(F.when(ever, F.col("x") + n + 1), **{f"sum_{n}": -F.col("sum"), f"n_{n}": -F.col("n")}))
    changes = F.array(event(F.col("x"), asked=True), event(F.col("from"), F.col("x"), **enters), *leaves)
    events = daily.select(KEY, F.explode(changes).alias("e")).select(KEY, "e.*").where(F.col("at").isNotNull())
    days = events.groupBy(KEY, "at").agg(F.max("latest").alias("latest"), F.max("asked").alias("asked"), *[F.sum(s).alias(s) for s in SUMS])
    upto = Window.partitionBy(KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(F.col(KEY).alias("_key"), "at", "asked", F.max("latest").over(upto).alias("latest"), *[F.sum(s).over(upto).alias(s) for s in SUMS])
    # Days without a fact of their own only carry the sums on.
    running = running.where("asked").drop("asked")

    joined = fact_rows.select(ID, KEY, DATE).join(running, (F.col(KEY) == F.col("_key")) & (day == F.col("at")), "left")
    means = [F.try_divide(f"sum_{n}", f"n_{n}").alias(f"avg_sales_{n}_known") for n in SPANS]
    return joined.select(
        ID, F.col("rows").alias("known_rows"), *means, F.try_divide("promo_sum", "promo_n").alias("shopsales_promo_known"),
        F.try_divide("open", "rows").alias("shopavg_open_known"), (day - F.col("latest")).cast("int").alias("days_since_known"),
    )
