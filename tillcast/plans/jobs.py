"""Job entry points: each takes a Spark session and the folder holding the
input tables and returns the job's result as a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as C

from tillcast.functions.calendar import ntz_literal
from tillcast.plans import features as X
from tillcast.plans import files as F
from tillcast.plans import horizon as H
from tillcast.plans import known as K
from tillcast.plans import pipeline as P
from tillcast.plans import retail as R
from tillcast.plans import retrieval as Q
from tillcast.plans import store_models as S
from tillcast.plans import training as T
from tillcast.plans import view as V
from tillcast.plans import wide_models as W
from tillcast.plans.catalog import STORE_CATALOG
from tillcast.plans.incremental import FeatureTable
from tillcast.plans.profile import view_profile
from tillcast.session import new_work_dir
from tillcast.sources.tables import read_table, replace_table
from tillcast.streaming.push import push_features

# Concurrent writers allowed into the feature tables.
FEATURE_TABLE_WRITERS = 5
# Load time from which facts count as the new load of an incremental build.
NEW_LOAD = dt.datetime(2021, 7, 1)
# Bytes of log files that one micro-batch of pushed features takes.
PUSH_BYTES = 128 << 20


def store_enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    return X.store_enriched_records(R.facts(spark, folder), R.profiles(spark, folder))


def daily_flags(spark: SparkSession, folder: str) -> DataFrame:
    return X.daily_flags(R.facts(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return X.calendar_features(R.facts(spark, folder))


def competition_features(spark: SparkSession, folder: str) -> DataFrame:
    return X.competition_features(R.facts(spark, folder), R.profiles(spark, folder))


def store_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return X.store_daily_series(R.facts(spark, folder))


def store_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return X.store_sales_profile(R.facts(spark, folder))


def store_history_means(spark: SparkSession, folder: str) -> DataFrame:
    return X.store_history_means(R.facts(spark, folder))


def state_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return X.state_daily_weather(R.weather(spark, folder))


def weather_enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    return X.weather_enriched_records(R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder))


def relative_weather(spark: SparkSession, folder: str) -> DataFrame:
    return X.relative_weather(R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder))


def relative_weather_unweighted(spark: SparkSession, folder: str) -> DataFrame:
    return X.relative_weather_unweighted(R.weather(spark, folder))


def trailing_sales_means(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_sales_means(R.facts(spark, folder))


def trailing_sales_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_sales_deviation(R.facts(spark, folder))


def trailing_promo_means(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_promo_means(R.facts(spark, folder))


def holiday_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return X.holiday_window_counts(R.facts(spark, folder))


def trailing_sales_median(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_sales_median(R.facts(spark, folder))


def trailing_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_trend_slope(R.facts(spark, folder))


def trailing_trend_ols(spark: SparkSession, folder: str) -> DataFrame:
    return X.trailing_trend_ols(R.facts(spark, folder))


def lag_by_days(spark: SparkSession, folder: str) -> DataFrame:
    return X.lag_by_days(R.facts(spark, folder))


def past_only_store_means(spark: SparkSession, folder: str) -> DataFrame:
    return X.past_only_store_means(R.facts(spark, folder))


def features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Store features from only those facts that had been loaded when each fact's day began."""
    return K.features_as_known(R.facts(spark, folder))


def open_yesterday(spark: SparkSession, folder: str) -> DataFrame:
    return X.open_yesterday(R.facts(spark, folder))


def lastmonth_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return X.lastmonth_yoy(R.facts(spark, folder))


def yoy_trend(spark: SparkSession, folder: str) -> DataFrame:
    return X.yoy_trend(R.facts(spark, folder))


def features_full(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flagship feature table, replace it in the work folder with at
    most five writers, and return the table as written."""
    table = X.features_full(R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder))
    return replace_table(table, new_work_dir(spark, "features_full"), FEATURE_TABLE_WRITERS)


def features_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flagship table from the loads before ``NEW_LOAD``, then bring it
    up to date with the rows loaded since."""
    rows, profile_rows, weather_rows = R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder)
    late = C.coalesce(C.col("event_timestamp") >= ntz_literal(NEW_LOAD), C.lit(False))
    table = FeatureTable(spark, new_work_dir(spark, "features_incremental"))
    table.update(rows.where(~late), rows.where(~late), profile_rows, weather_rows)
    table.update(rows, rows.where(late), profile_rows, weather_rows)
    return table.rows()


def features_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Build the second feature table and replace it with at most five writers."""
    table = X.features_rolling(R.facts(spark, folder), R.profiles(spark, folder))
    return replace_table(table, new_work_dir(spark, "features_rolling"), FEATURE_TABLE_WRITERS)


# ------------------------------------------------------------- retrieval

AS_OF = dt.datetime(2021, 6, 30)
SNAPSHOT_RUN_ENDS = (dt.datetime(2020, 12, 31), dt.datetime(2021, 7, 31, 23, 59, 59, 999999))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_log")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_requests")


def entity_spine(spark: SparkSession, folder: str) -> DataFrame:
    return Q.entity_spine(_log(spark, folder))


def feature_asof_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return Q.feature_asof_lookup(_requests(spark, folder), _log(spark, folder))


def feature_set_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The features of the set ``store_activity``, from two views, as of each request."""
    tables = {"store_stats": _log(spark, folder), "daily_facts": R.facts(spark, folder)}
    return STORE_CATALOG.lookup(_requests(spark, folder).select(*Q.REQUEST_COLUMNS), tables, "store_activity", Q.TS)


def latest_store_features(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_store_features(_log(spark, folder), AS_OF)


def snapshot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return Q.snapshot_lookup(_requests(spark, folder), Q.feature_snapshot(_log(spark, folder)))


def on_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    return Q.on_demand_features(Q.feature_asof_lookup(_requests(spark, folder), _log(spark, folder)))


def feature_snapshot_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental runs into a fresh versioned snapshot; returns the final version."""
    store = Q.snapshot_store(spark, new_work_dir(spark, "feature_snapshot"))
    log = _log(spark, folder)
    version = None
    for end in SNAPSHOT_RUN_ENDS:
        version = store.run_incremental(log, Q.TS, Q.CREATED, end)
    return store.read(version)


def feature_push_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feature log into a history table and a versioned snapshot;
    returns the final snapshot."""
    work = new_work_dir(spark, "feature_push")
    # Every fold rewrites most of the snapshot, so many small files are taken at once.
    log_schema = _log(spark, folder).schema
    stream = (
        spark.readStream.schema(log_schema)
        .option("maxBytesPerTrigger", PUSH_BYTES)
        .parquet(f"{folder.rstrip('/')}/feature_log.parquet*")
    )
    store = Q.snapshot_store(spark, f"{work}/snapshot")
    push_features(stream, f"{work}/history", store, f"{work}/_checkpoint")
    return store.current()


# -------------------------------------------------------------- training

# The months of the test period after the cutoff date.
BACKTEST_MONTHS = [dt.date(2021, month, 1) for month in range(2, 8)]


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return T.training_set(spark, R.facts(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return T.standardize_features(T.prepared(spark, R.facts(spark, folder)))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return T.holdout_split(T.training_rows(spark, R.facts(spark, folder)))


def cutoff_split(spark: SparkSession, folder: str) -> DataFrame:
    return T.cutoff_split_rows(T.training_rows(spark, R.facts(spark, folder)))


def standardize_before_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return T.standardize_before_cutoff(T.prepared(spark, R.facts(spark, folder)))


def baseline_rmspe(spark: SparkSession, folder: str) -> DataFrame:
    return T.baseline_rmspe(R.facts(spark, folder))


def gbt_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return T.gbt_forecast(spark, R.facts(spark, folder), new_work_dir(spark, "gbt_forecast"))


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return T.linear_forecast(spark, R.facts(spark, folder), new_work_dir(spark, "linear_forecast"))


def parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    return T.parameter_search(spark, R.facts(spark, folder), new_work_dir(spark, "parameter_search"))


def refit_best(spark: SparkSession, folder: str) -> DataFrame:
    return T.refit_best(spark, R.facts(spark, folder), new_work_dir(spark, "refit_best"))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Sales forecast of every store for its next open day, by the refitted model."""
    return T.next_day_forecast(spark, R.facts(spark, folder), new_work_dir(spark, "next_day_forecast"))


def six_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of every active store for the coming six weeks, each day building on those before."""
    return H.forecast_weeks(spark, R.facts(spark, folder), new_work_dir(spark, "six_week_forecast"))


def store_level_models(spark: SparkSession, folder: str) -> DataFrame:
    """One linear sales model per store, scored on the months behind the cutoff date."""
    return S.store_level_models(spark, R.facts(spark, folder), new_work_dir(spark, "store_level_models"))


def feature_table_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on the wide feature view instead of four calendar fields."""
    rows = R.facts(spark, folder)
    view = V.view_rows(X.features_full(rows, R.profiles(spark, folder), R.weather(spark, folder)))
    return W.feature_table_forecast(spark, rows, view, new_work_dir(spark, "feature_table_forecast"))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly errors of the sales model and of the naive forecast over the test period."""
    return W.forecast_backtest(spark, R.facts(spark, folder), BACKTEST_MONTHS)


# ---------------------------------------------------------- files, JDBC


def weather_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the per-state weather rows (tagged with their file) and write the
    merged table as one headed CSV file."""
    readings = read_table(spark, folder, "weather_readings")
    return F.merge_weather_files(readings, new_work_dir(spark, "weather_merge"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return F.csv_round_trip(R.profiles(spark, folder), new_work_dir(spark, "csv_round_trip"))


def jdbc_overwrite_read(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a table of an embedded database (visible to this process only)
    with the state weather, then read it back."""
    url = F.embedded_url(new_work_dir(spark, "jdbc"))
    return F.jdbc_overwrite_read(R.weather(spark, folder), url, "STATE_WEATHER", F.EMBEDDED_DRIVER, FEATURE_TABLE_WRITERS)


def bulk_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the facts in batches of 2,000 to a record table of an embedded
    database, created if absent, and return the table."""
    url = F.embedded_url(new_work_dir(spark, "bulk_append"))
    return F.append_records(R.facts(spark, folder), url, "RECORD", F.EMBEDDED_DRIVER, batch_rows=2000)


def table_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the facts into a copy of the archive table; returns the archive."""
    archive = new_work_dir(spark, "archive")
    read_table(spark, folder, "archived_records").write.parquet(archive)
    return F.archive_new_rows(R.facts(spark, folder), archive)


# ------------------------------------------------------------ message bus


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    bus = new_work_dir(spark, "bus")
    return P.publish_tables(R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder), bus)


def publish_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three tables as Avro messages framed with schema ids, and read them back."""
    tables = R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder)
    return P.publish_avro(*tables, new_work_dir(spark, "bus"), new_work_dir(spark, "avro_fields"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_records(_deliveries(spark, folder), new_work_dir(spark, "rejects"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return P.record_violations(_deliveries(spark, folder))


def _bus_with_deliveries(spark: SparkSession, folder: str) -> str:
    bus = new_work_dir(spark, "bus")
    P.stage_deliveries(_deliveries(spark, folder), bus)
    return bus


def ingest_records_topic(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus_with_deliveries(spark, folder)
    return P.ingest_topic(spark, bus, "record", new_work_dir(spark, "ingest"))


def ingest_stores_topic(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus_with_deliveries(spark, folder)
    return P.ingest_topic(spark, bus, "store", new_work_dir(spark, "ingest"))


def ingest_weather_topic(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus_with_deliveries(spark, folder)
    return P.ingest_topic(spark, bus, "weather", new_work_dir(spark, "ingest"))


def ingest_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages of the three topic loads, per topic, broken rule and batch."""
    return P.quarantine_report(spark, _bus_with_deliveries(spark, folder), new_work_dir(spark, "ingest"))


def ingest_to_features(spark: SparkSession, folder: str) -> DataFrame:
    bus = _bus_with_deliveries(spark, folder)
    archive = new_work_dir(spark, "archive")
    read_table(spark, folder, "archived_records").write.parquet(archive)
    return P.ingest_to_features(spark, bus, archive, new_work_dir(spark, "ingest"), FEATURE_TABLE_WRITERS)


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs of the scheduled flow; the first finds only the earlier half of
    each topic partition's messages, the second all.  Returns the feature table."""
    messages = _deliveries(spark, folder)
    last = messages.groupBy("topic", "partition").agg(C.max("offset").alias("_last"))
    early = C.col("offset") * 2 <= C.col("_last")
    halves = messages.join(last, ["topic", "partition"])
    bus, work, archive = (new_work_dir(spark, label) for label in ("bus", "refresh", "archive"))
    read_table(spark, folder, "archived_records").write.parquet(archive)
    for found in (early, ~early):
        P.stage_deliveries(halves.where(found), bus)
        table = P.refresh_features(spark, bus, archive, work)
    return table


def feature_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flagship feature table, register the offline view over it and
    return the view's typed rows."""
    table = X.features_full(R.facts(spark, folder), R.profiles(spark, folder), R.weather(spark, folder))
    work = new_work_dir(spark, "feature_view")
    written = replace_table(table, f"{work}/table")
    V.register_view(spark, f"{work}/registry", V.STORE_VIEW, f"{work}/table")
    return V.view_rows(written)


def feature_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields of the feature view per load month, from the written feature table."""
    return view_profile(feature_view_rows(spark, folder))
