"""Retail tables: loading, store profiles and the per-row flags shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.flags import daily_flag_columns
from tillcast.sources.tables import read_table

KEY = "store"
DATE = "date"
ID = "id"

RECORD_COLUMNS = [
    "id",
    "store",
    "dayofweek",
    "date",
    "sales",
    "customers",
    "open",
    "promo",
    "schoolholiday",
    "stateholiday",
    "event_timestamp",
]
PROFILE_COLUMNS = [
    "storetype",
    "assortment",
    "competitiondistance",
    "competitionopensincemonth",
    "competitionopensinceyear",
    "promo2",
    "promo2sinceweek",
    "promo2sinceyear",
    "promointerval",
    "storestate",
]


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_records")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_profiles")


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_weather")


def distinct_profiles(profile_rows: DataFrame) -> DataFrame:
    """Profile rows reduced to distinct rows; a NULL store can match nothing."""
    return profile_rows.where(F.col(KEY).isNotNull()).select(KEY, *PROFILE_COLUMNS).distinct()


def store_states(profile_rows: DataFrame) -> DataFrame:
    """Distinct (store, storestate) pairs of the profiles."""
    return profile_rows.where(F.col(KEY).isNotNull()).select(KEY, "storestate").distinct()


def with_flags(fact_rows: DataFrame) -> DataFrame:
    """Add open, promo, school, state, holiday and closure flags (0/1)."""
    return fact_rows.withColumns(daily_flag_columns())
