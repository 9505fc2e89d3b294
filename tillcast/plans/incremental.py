"""The flagship feature table kept up to date load by load.

New facts change every row of their stores, since the history means cover a
store's whole history, and a store's new profile changes all its rows too.  At
other stores, new facts, profiles and weather change only weather columns, on
the states and days whose weather comes out different.  Buckets of stores
without any change aren't read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.daily import DAY
from tillcast.plans.features import FULL_COLUMNS, flagship_rollup, flagship_rows, state_weather_features
from tillcast.plans.retail import DATE, KEY, store_states
from tillcast.sources.buckets import BucketedTable
from tillcast.sources.tables import stored, version_path

WEATHER = ["weather_maxtemp", "weather_precip", "relativeweather_maxtemp", "relativeweather_precip"]


class FeatureTable:
    """Numbered versions of the feature table, of the per-day rollup behind it and of the states' weather.

    The rows are written last, and the others are read at the rows' version.
    So an update that breaks off leaves the table as it was, and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = BucketedTable(spark, f"{self.root}/rows", [KEY], buckets)
        self.rollup = BucketedTable(spark, f"{self.root}/rollup", [KEY], buckets)

    def current(self) -> int | None:
        """The number of the newest version."""
        return max(self.table.versions(), default=None)

    def rows(self) -> DataFrame:
        return self.table.read(self.current()).select(*FULL_COLUMNS)

    def loaded(self) -> dict[str, int]:
        """What the newest version was told about its loads."""
        return {} if self.current() is None else self.table.notes(self.current())

    def update(
        self, fact_rows: DataFrame, new_rows: DataFrame, profile_rows: DataFrame, weather_rows: DataFrame,
        new_profiles: DataFrame | None = None, loaded: dict[str, int] | None = None,
    ) -> None:
        """Write the next version, unless nothing has changed.

        ``new_rows`` are the facts and ``new_profiles`` the profiles that no
        update has had yet; ``fact_rows``, ``profile_rows`` and ``weather_rows``
        are all there are, the new ones included.  ``loaded`` is kept with the
        version.
        """
        before = self.current()
        changed = new_rows.select(KEY)
        if new_profiles is not None:
            changed = changed.union(new_profiles.select(KEY))
        stores = stored(changed.where(F.col(KEY).isNotNull()).distinct(), "stores")
        target = (before or 0) + 1

        rollup = flagship_rollup(new_rows)
        days = self.rollup.touched(new_rows)
        if before is not None:
            rollup = _added(self.rollup.read(before, days), stored(rollup, "new_days"))
        self.rollup.write(rollup, days, before, target, shuffle=False)
        rollup = self.rollup.read(target)

        weather_path = version_path(f"{self.root}/weather", target)
        state_weather_features(fact_rows, profile_rows, weather_rows, rollup).write.mode("overwrite").parquet(weather_path)
        weather = self.spark.read.parquet(weather_path)
        if before is None:
            table = flagship_rows(fact_rows, profile_rows, rollup, weather)
            self.table.write(table, [], None, target, loaded, shuffle=False)
            return
        fresh = stored(weather.exceptAll(self.spark.read.parquet(version_path(f"{self.root}/weather", before))), "weather")
        felt = store_states(profile_rows).join(fresh.select("storestate").distinct(), "storestate", "left_semi").select(KEY)
        touched = self.table.touched(stores.union(felt))
        if not touched:
            return
        own = self.table.touched(stores)
        own_facts = fact_rows.join(stores, KEY, "left_semi")
        rebuilt = flagship_rows(own_facts, profile_rows, self.rollup.read(target, own).join(stores, KEY, "left_semi"), weather)
        others = self.table.read(before, touched).join(stores, KEY, "left_anti")
        self.table.write(rebuilt.unionByName(_with_weather(others, fresh)), touched, before, target, loaded, shuffle=False)


def _added(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rollup of all facts, from those of the earlier and of the new ones.

    Earlier rows of dates without new facts stay as they are, and out of the shuffle.
    """
    old = old.select(*new.columns)
    dates = F.broadcast(new.select(F.col(DATE).alias("_date")).distinct())
    met = F.col(DATE).eqNullSafe(F.col("_date"))
    sums = [f for f in new.schema.fields if f.name not in (KEY, DATE, DAY)]
    both = old.join(dates, met, "left_semi").unionByName(new).groupBy(KEY, DATE, DAY)
    changed = both.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])
    return changed.unionByName(old.join(dates, met, "left_anti"))


def _with_weather(rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """``rows`` with the weather columns of the states and days in ``fresh`` replaced."""
    joined = rows.join(fresh.select("storestate", DATE, F.struct(*WEATHER).alias("_new")), ["storestate", DATE], "left")
    return joined.withColumns({c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in WEATHER}).drop("_new")
