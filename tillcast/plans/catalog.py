"""Lookups by feature reference: lists of ``view:field``, or named feature sets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.joins import History, asof_histories
from tillcast.operators.latest import latest_per_key
from tillcast.plans.view import DBL, LONG, FeatureView


class FeatureCatalog:
    """Feature views and named sets of their features.

    Results name a feature ``view__field``.  A name that no view, field or set
    has is a ``KeyError``.
    """

    def __init__(self, views: Iterable[FeatureView], sets: Mapping[str, Sequence[str]] | None = None):
        self.views = {view.name: view for view in views}
        self.sets = dict(sets or {})
        for features in self.sets.values():
            self.resolve(features)

    def resolve(self, features: str | Sequence[str]) -> dict[str, list[str]]:
        """The fields asked for of each view, from a set's name or a list of references."""
        if isinstance(features, str):
            if features not in self.sets:
                raise KeyError(f"no feature set {features!r}")
            features = self.sets[features]
        found: dict[str, list[str]] = {}
        for reference in dict.fromkeys(features):
            name, _, field = reference.partition(":")
            if name not in self.views:
                raise KeyError(f"no feature view {name!r}")
            if field not in dict(self.views[name].fields):
                raise KeyError(f"no field {field!r} in feature view {name!r}")
            found.setdefault(name, []).append(field)
        return found

    def _columns(self, features: str | Sequence[str]) -> list[str]:
        listed = self.sets[features] if isinstance(features, str) else features
        return [reference.replace(":", "__") for reference in dict.fromkeys(listed)]

    def lookup(self, requests: DataFrame, tables: Mapping[str, DataFrame], features: str | Sequence[str], ts: str) -> DataFrame:
        """``requests`` with the features as of their time ``ts``.

        ``tables`` has the rows of each view.  A view gives the values of its
        newest row at or before that time and no older than its time to live.
        All views of one key are looked up in one pass.
        """
        wanted = self.resolve(features)
        out = requests
        for key in dict.fromkeys(self.views[name].entity for name in wanted):
            histories = []
            for name, fields in wanted.items():
                view = self.views[name]
                if view.entity == key:
                    histories.append(History(tables[name], view.ts_col, fields, [f"{name}__{f}" for f in fields], view.ttl, view.tiebreak))
            out = asof_histories(out, histories, key, ts)
        return out.select(*requests.columns, *self._columns(features))

    def current(self, requests: DataFrame, tables: Mapping[str, DataFrame], features: str | Sequence[str]) -> DataFrame:
        """``requests`` with each key's newest features, whatever their age.

        ``tables`` has the rows of each view, or its latest-per-key snapshot.
        """
        out = requests
        for name, fields in self.resolve(features).items():
            view = self.views[name]
            newest = latest_per_key(tables[name], [view.entity], [view.ts_col, *view.tiebreak], fields)
            newest = newest.select(F.col(view.entity).alias("_key"), *[F.col(f).alias(f"{name}__{f}") for f in fields])
            out = out.join(newest, F.col(view.entity) == F.col("_key"), "left").drop("_key")
        return out.select(*requests.columns, *self._columns(features))


STORE_STATS = FeatureView(
    "store_stats", "store", "event_timestamp", dt.timedelta(days=7000),
    (("prevquarter_sales", DBL), ("shopavg_open", DBL), ("promo", LONG), ("daysincompetition", LONG), ("weather_maxtemp", LONG)),
    tiebreak=("created",),
)
DAILY_FACTS = FeatureView(
    "daily_facts", "store", "event_timestamp", dt.timedelta(days=7),
    (("sales", T.IntegerType()), ("customers", T.IntegerType()), ("promo", T.BooleanType())), tiebreak=("date", "id"),
)
STORE_CATALOG = FeatureCatalog(
    [STORE_STATS, DAILY_FACTS],
    {"store_activity": ["store_stats:prevquarter_sales", "store_stats:promo", "daily_facts:sales", "daily_facts:customers", "daily_facts:promo"]},
)
