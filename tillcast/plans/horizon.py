"""Sales of the coming weeks, day by day: each day's forecast becomes part of
the history that the next days are forecast from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_parts, epoch_day
from tillcast.operators.models import GBT_DEFAULTS, RunLog, fit_grouped_gbt, load_model, mse, rmspe, save_model
from tillcast.plans.retail import DATE, KEY
from tillcast.plans.training import CALENDAR, LABEL, SEED
from tillcast.session import ensure_checkpoint_dir
from tillcast.sources.tables import stored

FIRST_DAY = dt.date(2021, 6, 20)
DAYS = 42
#: Days whose mean sales describe how a store does at present.
RECENT = 30
#: A store is forecast when it has a row in this many days before the first forecast day.
ACTIVE = 90
#: Days forecast in one job before their result is stored.
STEP = 7
FEATURES = [*CALENDAR, "usual", "recent"]


def _mean(values: Column) -> Column:
    """The mean of an array's entries that aren't NULL."""
    there = F.filter(values, lambda v: v.isNotNull())
    return F.aggregate(there, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(there), F.lit(0))


def known_before(fact_rows: DataFrame, first_day: dt.date) -> DataFrame:
    """Facts that were both dated and loaded before ``first_day``."""
    start = F.lit(first_day.isoformat())
    return fact_rows.where((F.col(DATE) < start.cast("date")) & (F.col("event_timestamp") < start.cast("timestamp_ntz")))


def usual_weekdays(known: DataFrame) -> DataFrame:
    """Per store and weekday (0 is Monday), whether more of its rows are open than closed."""
    open_more = F.count_if("open") > F.count_if(~F.col("open"))
    return known.groupBy(KEY, F.weekday(DATE).alias("weekday")).agg(open_more.alias("usual"))


def training_history(known: DataFrame, weekdays: DataFrame) -> DataFrame:
    """Known rows with their calendar fields, whether the store usually opens, and its mean daily sales of late.

    Means run over one row per store and day, so a store with many rows a day
    weighs in no task.  Rows without sales or without recent sales are left out.
    """
    daily = known.groupBy(KEY, DATE).agg(F.avg(LABEL).alias("mean"))
    before = Window.partitionBy(KEY).orderBy(epoch_day(F.col(DATE))).rangeBetween(-RECENT, -1)
    daily = daily.select(KEY, DATE, F.weekday(DATE).alias("weekday"), F.avg("mean").over(before).alias("recent"))
    daily = daily.where("recent is not null").join(weekdays, [KEY, "weekday"])
    cal = calendar_parts(F.col(DATE))
    rows = known.where(F.col(LABEL).isNotNull()).select(KEY, DATE, F.col(LABEL).cast("double").alias("label"))
    return rows.join(daily, [KEY, DATE]).select(*[cal[c].alias(c) for c in CALENDAR], F.col("usual").cast("int").alias("usual"), "recent", "label")


def active_stores(known: DataFrame, weekdays: DataFrame, first_day: dt.date) -> DataFrame:
    """One row per active store: its ``usual`` weekdays, and in ``past`` its mean sales on each recent day, oldest first.

    A store whose latest rows are older than the recent days starts from its mean over the active days.
    """
    ago = F.datediff(F.lit(first_day.isoformat()).cast("date"), DATE)
    daily = known.where(ago <= ACTIVE).groupBy(KEY, ago.alias("ago")).agg(F.avg(LABEL).alias("mean"))
    stores = daily.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("ago", "mean"))).alias("days"))
    past = F.transform(F.sequence(F.lit(RECENT), F.lit(1), F.lit(-1)), lambda day: F.try_element_at("days", day))
    started = F.when(_mean(past).isNotNull(), past).otherwise(F.array_repeat(F.coalesce(_mean(F.map_values("days")), F.lit(0.0)), RECENT))
    usual = weekdays.where("usual").groupBy(KEY).agg(F.collect_set("weekday").alias("usual_days"))
    return stores.select(KEY, started.alias("past")).join(usual, KEY, "left").select(
        KEY, "past", F.coalesce("usual_days", F.array().cast("array<int>")).alias("usual_days")
    )


def forecast_weeks(
    spark: SparkSession, fact_rows: DataFrame, work: str, first_day: dt.date = FIRST_DAY, days: int = DAYS, settings: Mapping = GBT_DEFAULTS
) -> DataFrame:
    """``store``, ``date``, ``usually_open`` and ``prediction`` for every active store and each of ``days`` days.

    Boosted trees learn from the facts known before ``first_day``.  A day on
    which a store is usually closed is forecast as 0.  The model, its settings
    and its errors on the facts that it learned from are recorded as a run.
    Without facts to learn from, the stores' recent means are the forecast.
    """
    ensure_checkpoint_dir(spark)
    known = stored(known_before(fact_rows, first_day).select(KEY, DATE, "open", LABEL), "known")
    weekdays = stored(usual_weekdays(known), "weekdays")
    history = stored(training_history(known, weekdays), "history")
    model = None
    if not history.isEmpty():
        fitted = fit_grouped_gbt(history, FEATURES, "label", seed=SEED, binned=["recent"], **settings)
        path = save_model(fitted, f"{work}/models/weeks")
        model = load_model(path)
        errors = model.transform(history).agg(mse(F.col("label"), F.col("prediction")).alias("mse"), rmspe(F.col("label"), F.col("prediction")).alias("rmspe")).first()
        RunLog(spark, f"{work}/runs").record("forecast_weeks", settings, {"fit_mse": errors["mse"], "fit_rmspe": errors["rmspe"]}, model_path=path)

    state = active_stores(known, weekdays, first_day)
    for ahead in range(days):
        date = F.lit((first_day + dt.timedelta(ahead)).isoformat()).cast("date")
        cal = calendar_parts(date)
        opens = F.array_contains("usual_days", F.weekday(date))
        asked = state.withColumns({**{c: cal[c] for c in CALENDAR}, "usual": opens.cast("int"), "recent": _mean(F.slice("past", -RECENT, RECENT))})
        scored = model.transform(asked) if model else asked.withColumn("prediction", F.col("recent"))
        expected = F.when(F.col("usual") == 1, F.col("prediction")).otherwise(0.0)
        state = scored.select(KEY, "usual_days", F.array_append("past", expected).alias("past"))
        if ahead % STEP == STEP - 1:
            state = stored(state, "weeks")
    told = state.select(KEY, "usual_days", F.posexplode(F.slice("past", RECENT + 1, days)).alias("ahead", "prediction"))
    told = told.withColumn(DATE, F.date_add(F.lit(first_day.isoformat()).cast("date"), F.col("ahead")))
    return told.select(KEY, DATE, F.array_contains("usual_days", F.weekday(DATE)).alias("usually_open"), "prediction")
