"""One linear sales model per store, all fitted in one job.

A least-squares fit needs only sums of products, so each store's rows shrink to
one row of sums before they are shuffled, and a store may have any number of
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.models import RunLog, cutoff_split, mse, rmspe
from tillcast.plans.retail import DATE, ID, KEY
from tillcast.plans.training import CALENDAR, CUTOFF, LABEL, training_rows
from tillcast.sources.tables import stored

COEFFICIENTS = ["intercept", *[f"coef_{c}" for c in CALENDAR]]
PAIRS = list(combinations_with_replacement(range(len(CALENDAR) + 1), 2))


def fit_stores(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Intercept and coefficients of the least-squares fit of each key's ``LABEL`` on ``CALENDAR``.

    Where several fits are equally good, the one with the smallest coefficients is taken.
    """
    columns = [F.col(c).cast("double") for c in (*CALENDAR, LABEL)]
    products = [F.sum(columns[a] * columns[b]).alias(f"p{a}{b}") for a, b in PAIRS]
    sums = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)], *products)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(CALENDAR) + 1
        for batch in batches:
            mean = batch[[f"s{i}" for i in range(size)]].to_numpy() / batch[["n"]].to_numpy()
            spread = np.zeros((len(batch), size, size))
            for a, b in PAIRS:
                spread[:, a, b] = spread[:, b, a] = batch[f"p{a}{b}"] / batch["n"] - mean[:, a] * mean[:, b]
            weights = np.einsum("nab,nb->na", np.linalg.pinv(spread[:, :-1, :-1], rcond=1e-9, hermitian=True), spread[:, :-1, -1])
            fitted = np.column_stack([mean[:, -1] - (weights * mean[:, :-1]).sum(1), weights])
            yield pd.concat([batch[[key]], pd.DataFrame(fitted, columns=COEFFICIENTS, index=batch.index)], axis=1)

    return sums.mapInPandas(solve, f"{key} string, " + ", ".join(f"{c} double" for c in COEFFICIENTS))


def predicted(models: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """``rows`` with the ``prediction`` of their key's model, null without one."""
    found = rows.join(models.withColumnRenamed(key, "_of"), F.col(key) == F.col("_of"), "left")
    value = F.col("intercept")
    for name in CALENDAR:
        value = value + F.col(f"coef_{name}") * F.col(name)
    return found.select(*rows.columns, value.alias("prediction"))


def store_level_models(spark: SparkSession, fact_rows: DataFrame, work: str) -> DataFrame:
    """Fit every store on its rows before the cutoff date and score it on those from then on.

    The models are saved under ``work/models``, the errors over all stores as a run.
    """
    rows = training_rows(spark, fact_rows).join(fact_rows.select(ID, KEY), ID)
    rows = stored(rows.withColumn("split", cutoff_split(F.col(DATE), CUTOFF)), "training")
    fit_stores(rows.where("split = 'train'")).write.parquet(f"{work}/models")
    scored = stored(predicted(spark.read.parquet(f"{work}/models"), rows), "scored")

    def of(split: str, column: str):
        return F.when(F.col("split") == split, F.col(column))

    error = [mse(of("train", LABEL), of("train", "prediction")), mse(of("test", LABEL), of("test", "prediction"))]
    relative = rmspe(of("test", LABEL), of("test", "prediction"), skip_zero=True)
    overall = scored.agg(error[0].alias("train_mse"), error[1].alias("test_mse"), relative.alias("test_rmspe_nonzero")).first()
    RunLog(spark, f"{work}/runs").record("store_level_models", {"features": CALENDAR, "cutoff": str(CUTOFF)}, overall.asDict(), model_path=f"{work}/models")
    return scored.groupBy(KEY).agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.round(error[0], 4).alias("train_mse"), error[1].alias("test_mse"), relative.alias("test_rmspe_nonzero"),
    )
