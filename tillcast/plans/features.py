"""Per-store time-series features of the daily facts.

Row-level columns (flags, calendar parts, competition days) are projections.
Calendar-day windows (trailing means, deviations, medians, slopes, holiday
counts, day lags, past-only means) run on the per-store daily series from
``operators.daily`` and are joined back on (store, date).  Row-count lags use
``operators.positions``.  Store-level means are one partial aggregation.

Dimension-sized inputs (distinct profiles, per-state weather) are joined
without hints: the planner broadcasts them when their estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise, and
adaptive execution re-checks the choice with runtime sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_parts, cycle_day, days_since_start, epoch_day, is_saturday
from tillcast.functions.flags import daily_flag_columns
from tillcast.functions.numeric import log_bucket, safe_ratio
from tillcast.operators.daily import (
    DAY,
    FrameSums,
    trailing,
    trailing_mean_slopes,
    trailing_median,
    trailing_ols_slopes,
    with_frame_columns,
)
from tillcast.operators.positions import with_row_lags
from tillcast.plans.retail import (
    DATE,
    ID,
    KEY,
    PROFILE_COLUMNS,
    RECORD_COLUMNS,
    distinct_profiles,
    store_states,
    with_flags,
)
from tillcast.sources.tables import stored

SPANS = (30, 90, 180, 365, 730)
# Up to so many stores, their columns (some 200 bytes each) are sent to every executor.
BROADCAST_STORES = 500_000


# ---------------------------------------------------------------- row level


def store_enriched_records(fact_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Each fact with its store's profile attributes (left join, exact key)."""
    prof = distinct_profiles(profile_rows)
    return fact_rows.join(prof, KEY, "left").select(*RECORD_COLUMNS, *PROFILE_COLUMNS)


def daily_flags(fact_rows: DataFrame) -> DataFrame:
    return with_flags(fact_rows).select(
        ID, "open_flag", "promo_flag", "schoolholiday_flag", "stateholiday_flag", "holiday_flag", "closurefeat"
    )


def calendar_columns(date: Column) -> dict[str, Column]:
    dn = epoch_day(date)
    return {
        **calendar_parts(date),
        "date_num": dn,
        "daysinpromocycle": cycle_day(dn, 14),
        "secondary_promo_cycle_day": cycle_day(dn, 90),
    }


def calendar_features(fact_rows: DataFrame) -> DataFrame:
    cols = calendar_columns(F.col(DATE))
    return fact_rows.select(ID, *[c.alias(n) for n, c in cols.items()])


def competition_columns() -> dict[str, Column]:
    days = days_since_start(F.col(DATE), F.col("competitionopensinceyear"), F.col("competitionopensincemonth"))
    return {"daysincompetition": days, "rnd_competitiondistance": log_bucket(F.col("competitiondistance"))}


def competition_features(fact_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    enriched = store_enriched_records(fact_rows, profile_rows)
    cols = competition_columns()
    return enriched.select(ID, KEY, DATE, *[c.alias(n) for n, c in cols.items()])


# -------------------------------------------------------------- store level


def store_sales_profile(fact_rows: DataFrame) -> DataFrame:
    """Per store: mean sales overall, on promotion days, on Saturdays, the
    ratios to the overall mean and the share of open rows."""
    sales = F.col("sales")
    stats = fact_rows.groupBy(KEY).agg(
        F.avg(sales).alias("avg_sales_overall"),
        F.avg(F.when(F.col("promo"), sales)).alias("avg_sales_promo"),
        F.avg(F.when(is_saturday(F.col(DATE)), sales)).alias("avg_sales_saturday"),
        F.try_divide(F.count_if(F.col("open")).cast("double"), F.count(F.lit(1)).cast("double")).alias("prop_open"),
    )
    return stats.select(
        KEY,
        "avg_sales_overall",
        "avg_sales_promo",
        "avg_sales_saturday",
        safe_ratio(F.col("avg_sales_promo"), F.col("avg_sales_overall")).alias("promo_sales_ratio"),
        safe_ratio(F.col("avg_sales_saturday"), F.col("avg_sales_overall")).alias("saturday_sales_ratio"),
        "prop_open",
    )


def store_history_means(fact_rows: DataFrame) -> DataFrame:
    """Whole-history store means over all rows, future rows included."""
    f = with_flags(fact_rows)
    sales = F.col("sales")
    return f.groupBy(KEY).agg(
        F.avg("open_flag").alias("shopavg_open"),
        F.avg(safe_ratio(sales, F.col("customers"))).alias("shopavg_salespercustomer"),
        F.avg("schoolholiday_flag").alias("shopavg_schoolholiday"),
        F.avg(F.when(F.col("holiday_flag") == 1, sales)).alias("shopsales_holiday"),
        F.avg(F.when(F.col("promo_flag") == 1, sales)).alias("shopsales_promo"),
        F.avg(F.when(is_saturday(F.col(DATE)), sales)).alias("shopsales_saturday"),
    )


# ------------------------------------------------------------ daily series


def _daily_aggs() -> dict[str, Column]:
    sales, cust, promo = F.col("sales"), F.col("customers"), F.col("promo")
    spc = safe_ratio(sales, cust)
    sq = sales.cast("decimal(18,0)") * sales.cast("decimal(18,0)")
    sat = is_saturday(F.col(DATE))
    return {
        "n_rows": F.count(F.lit(1)),
        "c_sales": F.count(sales),
        "s_sales": F.sum(sales),
        "q_sales": F.sum(sq),
        "c_cust": F.count(cust),
        "s_cust": F.sum(cust),
        "c_sales_promo": F.count(F.when(promo, sales)),
        "s_sales_promo": F.sum(F.when(promo, sales)),
        "c_cust_promo": F.count(F.when(promo, cust)),
        "s_cust_promo": F.sum(F.when(promo, cust)),
        "s_holiday": F.sum("holiday_flag"),
        "s_open": F.sum("open_flag"),
        "c_spc": F.count(spc),
        "s_spc": F.sum(spc),
        "c_sales_sat": F.count(F.when(sat, sales)),
        "s_sales_sat": F.sum(F.when(sat, sales)),
    }


def store_day_rollup(fact_rows: DataFrame) -> DataFrame:
    """One row per store and date, the NULL date included, with every per-day
    sum and count the jobs use (one map-side-combined pass over the facts)."""
    aggs = _daily_aggs()
    rolled = with_flags(fact_rows).groupBy(KEY, DATE).agg(*[c.alias(n) for n, c in aggs.items()])
    return rolled.withColumn(DAY, epoch_day(F.col(DATE)))


def store_daily_series(fact_rows: DataFrame) -> DataFrame:
    """The per-store daily series as a table: row count, sales and customer
    sums and counts, and open, promotion and holiday rows, per store and day
    (the NULL day included)."""
    r = store_day_rollup(fact_rows)
    return r.select(
        KEY,
        DATE,
        "n_rows",
        F.col("c_sales").alias("sales_rows"),
        F.col("s_sales").alias("sales_sum"),
        F.col("c_cust").alias("customer_rows"),
        F.col("s_cust").alias("customers_sum"),
        F.col("s_open").alias("open_rows"),
        F.col("c_sales_promo").alias("promo_sales_rows"),
        F.col("s_holiday").alias("holiday_rows"),
    )


def daily_series(fact_rows: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """One row per store and non-NULL date with the sums and counts every
    calendar-day window needs."""
    r = rollup if rollup is not None else store_day_rollup(fact_rows)
    return r.where(F.col(DATE).isNotNull())


def sales_profile_from_rollup(rollup: DataFrame) -> DataFrame:
    """The store sales profile ratios and open share, summed from the per-day rollup."""

    def ratio(s_col: str, c_col: str) -> Column:
        return F.try_divide(F.sum(s_col).cast("double"), F.sum(c_col).cast("double"))

    means = rollup.groupBy(KEY).agg(
        ratio("s_sales", "c_sales").alias("_all"),
        ratio("s_sales_promo", "c_sales_promo").alias("_promo"),
        ratio("s_sales_sat", "c_sales_sat").alias("_sat"),
        ratio("s_open", "n_rows").alias("prop_open"),
    )
    return means.select(
        KEY,
        safe_ratio(F.col("_promo"), F.col("_all")).alias("promo_sales_ratio"),
        safe_ratio(F.col("_sat"), F.col("_all")).alias("saturday_sales_ratio"),
        "prop_open",
    )


def _frame_builders() -> dict[str, Callable[[FrameSums], Column]]:
    """Every per-day window column, by name, as a function of the frame sums."""
    b: dict[str, Callable[[FrameSums], Column]] = {}
    for n in SPANS:
        b[f"rolling_avg_sales_{n}"] = lambda w, n=n: w.mean("s_sales", "c_sales", -n, -1)
        b[f"rolling_avg_customers_{n}"] = lambda w, n=n: w.mean("s_cust", "c_cust", -n, -1)
        b[f"rolling_std_sales_{n}"] = lambda w, n=n: w.std("c_sales", "s_sales", "q_sales", -n, -1)
    b["prevquarter_dps_med"] = lambda w: w.mean("s_sales_promo", "c_sales_promo", -90, -1)
    b["prevquarter_cust_dps_med"] = lambda w: w.mean("s_cust_promo", "c_cust_promo", -90, -1)
    b["prevyear_cust_dps_med"] = lambda w: w.mean("s_cust_promo", "c_cust_promo", -365, -1)
    b["holidays_lastweek"] = lambda w: w.sliding("s_holiday", None, -7, -1)
    b["holidays_thisweek"] = lambda w: w.sliding("s_holiday", None, 0, 6)
    b["holidays_nextweek"] = lambda w: w.sliding("s_holiday", None, 1, 7)
    b["openyesterday_days"] = lambda w: w.mean("s_open", "n_rows", -1, -1)
    b["sales_30d_ago"] = lambda w: w.mean("s_sales", "c_sales", -30, -30)
    b["sales_365d_ago"] = lambda w: w.mean("s_sales", "c_sales", -365, -365)
    b["shopavg_open_past"] = lambda w: w.history_mean("s_open", "n_rows")
    b["shopavg_salespercustomer_past"] = lambda w: w.history_mean("s_spc", "c_spc")
    b["shopsales_promo_past"] = lambda w: w.history_mean("s_sales_promo", "c_sales_promo")
    return b


FRAME_COLUMNS = _frame_builders()
MEAN_SLOPES = {"linmod_quarterly": 90, "linmod_yearly": 365}
OLS_SLOPES = {"ols_slope_90": 90, "ols_slope_365": 365}


def daily_features(fact_rows: DataFrame, wanted: list[str], rollup: DataFrame | None = None) -> DataFrame:
    """The per-store daily series with the requested calendar-day window columns."""
    k = [KEY]
    d = daily_series(fact_rows, rollup)
    frame_cols = [c for c in wanted if c in FRAME_COLUMNS]
    if "lastmonth_yoy_days" in wanted:
        frame_cols += [c for c in ("sales_30d_ago", "sales_365d_ago") if c not in frame_cols]
    d = with_frame_columns(d, k, lambda w: {c: FRAME_COLUMNS[c](w) for c in frame_cols})
    if "lastmonth_yoy_days" in wanted:
        d = d.withColumn(
            "lastmonth_yoy_days",
            safe_ratio(F.col("sales_30d_ago") - F.col("sales_365d_ago"), F.col("sales_365d_ago")),
        )
    slopes = {c: n for c, n in MEAN_SLOPES.items() if c in wanted}
    if slopes:
        d = trailing_mean_slopes(d, k, slopes, "n_rows", "c_sales", "s_sales")
    ols = {c: n for c, n in OLS_SLOPES.items() if c in wanted}
    if ols:
        d = trailing_ols_slopes(d, k, ols, "c_sales", "s_sales")
    missing = [c for c in wanted if c not in d.columns]
    if missing:
        raise ValueError(f"unknown daily columns: {missing}")
    return d


def attach_daily(fact_rows: DataFrame, daily: DataFrame, columns: list[str]) -> DataFrame:
    """Join daily columns back to every fact row; NULL-dated rows get NULL."""
    right = daily.select(KEY, DATE, *columns)
    return fact_rows.join(right, [KEY, DATE], "left")


def _per_row(fact_rows: DataFrame, columns: list[str]) -> DataFrame:
    d = daily_features(fact_rows, columns)
    return attach_daily(fact_rows.select(ID, KEY, DATE), d, columns).select(ID, *columns)


def trailing_sales_means(fact_rows: DataFrame) -> DataFrame:
    cols = [f"rolling_avg_sales_{n}" for n in SPANS] + [f"rolling_avg_customers_{n}" for n in SPANS]
    return _per_row(fact_rows, cols)


def trailing_sales_deviation(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, [f"rolling_std_sales_{n}" for n in SPANS])


def trailing_promo_means(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["prevquarter_dps_med", "prevquarter_cust_dps_med", "prevyear_cust_dps_med"])


def holiday_window_counts(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["holidays_lastweek", "holidays_thisweek", "holidays_nextweek"])


def trailing_trend_slope(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["linmod_quarterly", "linmod_yearly"])


def trailing_trend_ols(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["ols_slope_90", "ols_slope_365"])


def lag_by_days(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["openyesterday_days", "sales_30d_ago", "sales_365d_ago", "lastmonth_yoy_days"])


def past_only_store_means(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, ["shopavg_open_past", "shopavg_salespercustomer_past", "shopsales_promo_past"])


def trailing_sales_median(fact_rows: DataFrame) -> DataFrame:
    meds = trailing_median(fact_rows, [KEY], DATE, "sales", {"median_sales_90": 90, "median_sales_365": 365})
    cols = ["median_sales_90", "median_sales_365"]
    return attach_daily(fact_rows.select(ID, KEY, DATE), meds, cols).select(ID, *cols)


# ---------------------------------------------------------------- row lags


def _lagged(fact_rows: DataFrame, lags: dict[str, tuple[str, int]], daily: DataFrame | None = None) -> DataFrame:
    """The rows with their row-count lags, and with the columns of their store's day in ``daily``."""
    return with_row_lags(fact_rows, KEY, DATE, ID, lags, daily=daily)


def open_yesterday(fact_rows: DataFrame) -> DataFrame:
    f = with_flags(fact_rows).select(ID, KEY, DATE, "open_flag")
    return _lagged(f, {"dayavg_openyesterday": ("open_flag", 1)}).select(ID, "dayavg_openyesterday")


def _yoy(lag30: Column, lag365: Column) -> Column:
    return safe_ratio(lag30.cast("double") - lag365.cast("double"), lag365)


def lastmonth_yoy(fact_rows: DataFrame) -> DataFrame:
    f = fact_rows.select(ID, KEY, DATE, "sales")
    lagged = _lagged(f, {"_lag30": ("sales", 30), "_lag365": ("sales", 365)})
    return lagged.select(ID, _yoy(F.col("_lag30"), F.col("_lag365")).alias("lastmonth_yoy"))


def yoy_trend(fact_rows: DataFrame) -> DataFrame:
    d = daily_features(fact_rows, ["rolling_avg_sales_365"])
    f = attach_daily(fact_rows.select(ID, KEY, DATE), d, ["rolling_avg_sales_365"])
    lagged = _lagged(f, {"_r365_prev": ("rolling_avg_sales_365", 365)})
    return lagged.select(ID, (F.col("rolling_avg_sales_365") - F.col("_r365_prev")).alias("yoy_trend"))


# ----------------------------------------------------------------- weather


def state_daily_weather(weather_rows: DataFrame) -> DataFrame:
    """One row per (state, date): row count and mean max temperature and rain."""
    w = weather_rows.where(F.col("state").isNotNull() & F.col(DATE).isNotNull())
    return w.groupBy("state", DATE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("maxtemperaturec").cast("double").alias("maxtemperaturec"),
        F.avg("precipitationmm").cast("double").alias("precipitationmm"),
    )


def _state_day_weather(weather_rows: DataFrame) -> DataFrame:
    return state_daily_weather(weather_rows).select(
        F.col("state").alias("storestate"),
        DATE,
        F.col("maxtemperaturec").alias("weather_maxtemp"),
        F.col("precipitationmm").alias("weather_precip"),
    )


def weather_enriched_records(fact_rows: DataFrame, profile_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    states = store_states(profile_rows)
    wd = _state_day_weather(weather_rows)
    return (
        fact_rows.select(ID, KEY, DATE)
        .join(states, KEY, "left")
        .join(wd, ["storestate", DATE], "left")
        .select(ID, KEY, DATE, "storestate", "weather_maxtemp", "weather_precip")
    )


def state_weather_features(
    fact_rows: DataFrame, profile_rows: DataFrame, weather_rows: DataFrame, rollup: DataFrame | None = None
) -> DataFrame:
    """Per (storestate, date) of the facts: the day's weather and its ratio to
    the trailing 7-day mean, each day weighted by its fact rows in the state.

    The weights come from the daily series (rows per store and day) spread
    over the stores' states, so no fact-level window is needed.
    """
    counts = daily_series(fact_rows, rollup).select(KEY, DATE, "n_rows")
    states = store_states(profile_rows).where(F.col("storestate").isNotNull())
    per_state = counts.join(states, KEY, "inner").groupBy("storestate", DATE).agg(F.sum("n_rows").alias("_w"))
    wd = _state_day_weather(weather_rows)
    day = per_state.join(wd, ["storestate", DATE], "left").withColumn(DAY, epoch_day(F.col(DATE)))
    day = day.withColumns(
        {
            "_sm": F.col("weather_maxtemp") * F.col("_w"),
            "_cm": F.when(F.col("weather_maxtemp").isNotNull(), F.col("_w")),
            "_sp": F.col("weather_precip") * F.col("_w"),
            "_cp": F.when(F.col("weather_precip").isNotNull(), F.col("_w")),
        }
    )
    k = ["storestate"]
    return day.select(
        "storestate",
        DATE,
        "weather_maxtemp",
        "weather_precip",
        safe_ratio(F.col("weather_maxtemp"), _sliding_mean("_sm", "_cm", k, 7)).alias("relativeweather_maxtemp"),
        safe_ratio(F.col("weather_precip"), _sliding_mean("_sp", "_cp", k, 7)).alias("relativeweather_precip"),
    )


def _sliding_mean(sum_col: str, count_col: str, keys: list[str], n: int) -> Column:
    """Trailing n-day mean from per-day weighted sums and weights (double sums stay
    on a moving frame, which avoids cancellation in running differences)."""
    w = trailing(keys, n)
    return F.try_divide(F.sum(sum_col).over(w), F.sum(count_col).over(w).cast("double"))


def relative_weather(fact_rows: DataFrame, profile_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    states = store_states(profile_rows)
    rel = state_weather_features(fact_rows, profile_rows, weather_rows).drop("weather_maxtemp", "weather_precip")
    return (
        fact_rows.select(ID, KEY, DATE)
        .join(states, KEY, "left")
        .join(rel, ["storestate", DATE], "left")
        .select(ID, "storestate", "relativeweather_maxtemp", "relativeweather_precip")
    )


def relative_weather_unweighted(weather_rows: DataFrame) -> DataFrame:
    day = state_daily_weather(weather_rows).withColumn(DAY, epoch_day(F.col(DATE)))
    w7 = trailing(["state"], 7)
    return day.select(
        "state",
        DATE,
        safe_ratio(F.col("maxtemperaturec"), F.avg("maxtemperaturec").over(w7)).alias("relativeweather_maxtemp"),
        safe_ratio(F.col("precipitationmm"), F.avg("precipitationmm").over(w7)).alias("relativeweather_precip"),
    )


# -------------------------------------------------------------- full jobs

FULL_COLUMNS = [
    "id", "store", "customers", "storetype", "assortment", "shopavg_open", "shopavg_salespercustomer",
    "shopavg_schoolholiday", "shopsales_holiday", "shopsales_promo", "shopsales_saturday", "date", "day",
    "dayofweek", "dayofyear", "month", "week", "year", "dayavg_openyesterday", "promo2", "promo2sinceweek",
    "promo2sinceyear", "daysinpromocycle", "primpromocycle", "promo", "promointerval", "competitiondistance",
    "competitionopensincemonth", "competitionopensinceyear", "daysincompetition", "daysincompetition_unrounded",
    "rnd_competitiondistance", "schoolholiday", "stateholiday", "holidays_lastweek", "holidays_nextweek",
    "holidays_thisweek", "prevquarter_dps_med", "prevhalfyear", "prevyear_med", "prevquarter_cust_dps_med",
    "prevyear_cust_dps_med", "lastmonth_yoy", "linmod_quarterly", "linmod_yearly", "weather_maxtemp",
    "weather_precip", "relativeweather_maxtemp", "relativeweather_precip", "closurefeat", "event_timestamp", "sales",
]

# Sums and counts of the per-day rollup that the flagship's daily columns need.
FULL_SUMS = ["n_rows", "c_sales", "s_sales", "c_sales_promo", "s_sales_promo", "c_cust_promo", "s_cust_promo", "s_holiday"]

ROLLING_COLUMNS = [
    "store", "date", "sales", "customers",
    *[c for n in SPANS for c in (f"rolling_avg_sales_{n}", f"rolling_std_sales_{n}")],
    *[f"rolling_avg_customers_{n}" for n in SPANS],
    "day_of_week", "week_of_year", "month", "year", "days_since_competition", "promo_cycle_day",
    "secondary_promo_cycle_day", "holidays_current_week", "holidays_last_week", "holidays_next_week",
    "trend_slope_90", "yoy_trend", "sales_per_customer", "promo_sales_ratio", "saturday_sales_ratio", "prop_open",
    "storetype", "assortment", "competitiondistance", "promo2", "promointerval",
]


def _store_columns(store_stats: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Store-level statistics and profiles, stored so that their number is known and they are sent to the rows."""
    stores = stored(store_stats.join(distinct_profiles(profile_rows), KEY, "left"), "stores")
    return F.broadcast(stores) if stores.count() <= BROADCAST_STORES else stores


def _with_store_columns(
    rows: DataFrame, daily: DataFrame, daily_cols: list[str], store_stats: DataFrame, profile_rows: DataFrame
) -> DataFrame:
    """Join daily window columns on store and date, then store-level statistics and profiles on the store.

    The rows are shuffled for the daily join alone.
    """
    return attach_daily(rows, daily, daily_cols).join(_store_columns(store_stats, profile_rows), KEY, "left")


def features_full(fact_rows: DataFrame, profile_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """The flagship feature table: 52 columns per fact row and profile.

    The per-day rollup, which most columns come from, is built once and stored.
    """
    rollup = stored(flagship_rollup(fact_rows), "rollup")
    weather_feats = stored(state_weather_features(fact_rows, profile_rows, weather_rows, rollup), "weather")
    return flagship_rows(fact_rows, profile_rows, rollup, weather_feats).select(*FULL_COLUMNS)


def flagship_rollup(fact_rows: DataFrame) -> DataFrame:
    """The per-day rollup with only the sums and counts behind the flagship's daily columns."""
    return store_day_rollup(fact_rows).select(KEY, DATE, DAY, *FULL_SUMS)


def flagship_rows(fact_rows: DataFrame, profile_rows: DataFrame, rollup: DataFrame, weather_feats: DataFrame) -> DataFrame:
    """The flagship columns and ``storestate`` of whole stores: all their facts, and
    their per-day rollup.  ``weather_feats`` is weighted by the facts of all stores."""
    # The other flags follow from the row itself and are added after the shuffles.
    f = fact_rows.withColumn("open_flag", daily_flag_columns()["open_flag"])
    daily_cols = [
        "holidays_lastweek", "holidays_nextweek", "holidays_thisweek", "prevquarter_dps_med",
        "rolling_avg_sales_180", "rolling_avg_sales_365", "prevquarter_cust_dps_med", "prevyear_cust_dps_med",
        "linmod_quarterly", "linmod_yearly",
    ]
    daily = daily_features(fact_rows, daily_cols, rollup).select(KEY, DATE, *daily_cols)
    lags = {"dayavg_openyesterday": ("open_flag", 1), "_lag30": ("sales", 30), "_lag365": ("sales", 365)}
    joined = _lagged(f, lags, daily).join(_store_columns(store_history_means(fact_rows), profile_rows), KEY, "left")
    joined = with_flags(joined.join(weather_feats, ["storestate", DATE], "left"))
    cal = calendar_columns(F.col(DATE))
    comp = competition_columns()
    out = joined.withColumns(
        {
            **{n: cal[n] for n in ("day", "dayofweek", "dayofyear", "month", "week", "year", "daysinpromocycle")},
            "primpromocycle": F.col("promo_flag"),
            "daysincompetition": comp["daysincompetition"],
            "daysincompetition_unrounded": comp["daysincompetition"],
            "rnd_competitiondistance": comp["rnd_competitiondistance"],
            "prevhalfyear": F.col("rolling_avg_sales_180"),
            "prevyear_med": F.col("rolling_avg_sales_365"),
            "lastmonth_yoy": _yoy(F.col("_lag30"), F.col("_lag365")),
        }
    )
    return out.select(*FULL_COLUMNS, "storestate")


def features_rolling(fact_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """The second feature table: 40 columns per fact row and profile.

    The per-day rollup and its window columns are built once and stored.
    """
    roll = [c for n in SPANS for c in (f"rolling_avg_sales_{n}", f"rolling_std_sales_{n}")]
    roll += [f"rolling_avg_customers_{n}" for n in SPANS]
    daily_cols = [*roll, "holidays_lastweek", "holidays_nextweek", "holidays_thisweek", "linmod_quarterly"]
    rollup = stored(store_day_rollup(fact_rows), "rollup")
    profile = sales_profile_from_rollup(rollup)
    daily = stored(daily_features(fact_rows, daily_cols, rollup).select(KEY, DATE, *daily_cols), "daily")
    base = fact_rows.select(ID, KEY, DATE, "sales", "customers")
    # yoy_trend needs the 365-day mean of the row 365 places earlier, which is that of its day.
    earlier = daily.select(KEY, F.col(DATE).alias("_earlier"), F.col("rolling_avg_sales_365").alias("_r365_prev"))
    lagged = _lagged(base, {"_earlier": (DATE, 365)}).join(earlier, [KEY, "_earlier"], "left")
    joined = _with_store_columns(lagged, daily, daily_cols, profile, profile_rows)
    cal = calendar_columns(F.col(DATE))
    comp = competition_columns()
    out = joined.withColumns(
        {
            "day_of_week": cal["dayofweek"],
            "week_of_year": cal["week"],
            "month": cal["month"],
            "year": cal["year"],
            "days_since_competition": comp["daysincompetition"],
            "promo_cycle_day": cal["daysinpromocycle"],
            "secondary_promo_cycle_day": cal["secondary_promo_cycle_day"],
            "holidays_current_week": F.col("holidays_thisweek"),
            "holidays_last_week": F.col("holidays_lastweek"),
            "holidays_next_week": F.col("holidays_nextweek"),
            "trend_slope_90": F.col("linmod_quarterly"),
            "yoy_trend": F.col("rolling_avg_sales_365") - F.col("_r365_prev"),
            "sales_per_customer": safe_ratio(F.col("sales"), F.col("customers")),
        }
    )
    return out.select(*ROLLING_COLUMNS)
