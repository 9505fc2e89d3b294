"""Laws of the feature jobs on real tables: row counts, no look-ahead, and
independence from the input partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillcast.plans import features as X
from tillcast.plans import retail as R


def test_one_profile_per_store_keeps_fact_rows(spark, sf001):
    facts, weather = R.facts(spark, sf001), R.weather(spark, sf001)
    w = Window.partitionBy("store").orderBy(*R.PROFILE_COLUMNS)
    one = R.profiles(spark, sf001).where(F.col("store").isNotNull()).withColumn("_n", F.row_number().over(w))
    one = one.where(F.col("_n") == 1).drop("_n")
    out = X.features_full(facts, one, weather)
    assert out.count() == facts.count()
    assert out.select("id").distinct().count() == facts.count()


def test_trailing_values_ignore_the_future(spark, sf001):
    facts = R.facts(spark, sf001)
    cut = "2020-06-01"
    changed = facts.withColumn(
        "sales", F.when(F.col("date") >= F.lit(cut).cast("date"), F.col("sales") * 3 + 7).otherwise(F.col("sales"))
    )
    cols = ["rolling_avg_sales_30", "rolling_avg_sales_365", "rolling_avg_sales_730"]
    before = X.trailing_sales_means(facts).select("id", *cols)
    after = X.trailing_sales_means(changed).select("id", *[F.col(c).alias(f"{c}_x") for c in cols])
    early = facts.where(F.col("date") <= F.lit(cut).cast("date")).select("id")
    j = early.join(before, "id").join(after, "id")
    diff = j.where(" OR ".join(f"NOT ({c} <=> {c}_x)" for c in cols)).count()
    assert diff == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    facts = R.facts(spark, sf001)
    a = X.lastmonth_yoy(facts).collect()
    b = X.lastmonth_yoy(facts.repartition(13, "id")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
