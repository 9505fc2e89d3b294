"""Laws of the forecast for the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillcast.plans import horizon as H

FEW_TREES = {"learning_rate": 0.3, "max_depth": 4, "num_round": 8}


def test_forecast_beats_the_recent_mean_and_ignores_later_facts(spark, sf0001, tmp_path):
    facts = spark.read.parquet(f"{sf0001}/shop_records.parquet")
    first, last = dt.date(2021, 6, 20), dt.date(2021, 7, 31)
    got = {(r["store"], r["date"]): r for r in H.forecast_weeks(spark, facts, str(tmp_path / "a"), settings=FEW_TREES).collect()}
    known = [r for r in facts.collect() if r["date"] and r["event_timestamp"] and r["date"] < first and r["event_timestamp"].date() < first]
    recent = {}
    for r in known:
        if r["date"] >= first - dt.timedelta(90):
            recent.setdefault(r["store"], []).append(r["sales"])
    assert set(got) == {(s, first + dt.timedelta(d)) for s in recent for d in range(42)}
    votes = {}
    for r in known:
        votes[r["store"], r["date"].weekday()] = votes.get((r["store"], r["date"].weekday()), 0) + {True: 1, False: -1, None: 0}[r["open"]]
    assert all(r["usually_open"] == (votes.get((s, d.weekday()), 0) > 0) for (s, d), r in got.items())
    assert all(r["prediction"] is not None and (r["usually_open"] or r["prediction"] == 0) for r in got.values())

    ours, naive = [], []
    for r in facts.where(F.col("date").between(first, last) & F.col("sales").isNotNull()).collect():
        sales = [s for s in recent.get(r["store"], []) if s is not None]
        if sales:
            ours.append((got[r["store"], r["date"]]["prediction"] - r["sales"]) ** 2)
            naive.append((sum(sales) / len(sales) - r["sales"]) ** 2)
    assert sum(ours) < sum(naive)

    early = H.known_before(facts, first)
    again = {(r["store"], r["date"]): r["prediction"] for r in H.forecast_weeks(spark, early, str(tmp_path / "b"), settings=FEW_TREES).collect()}
    assert again.keys() == got.keys() and all(abs(again[k] - got[k]["prediction"]) < 1e-6 for k in again)
    assert spark.read.parquet(str(tmp_path / "a" / "runs")).select("run").first()[0] == "forecast_weeks"


def test_forecasts_become_history(spark, tmp_path):
    # Without sales to learn from, a store's recent mean is carried on; no store is active in an empty table.
    schema = "store string, date date, open boolean, sales int, event_timestamp timestamp_ntz"
    loaded = dt.datetime(2021, 6, 19, 20)
    rows = [("7", dt.date(2021, 6, 18), True, 60, loaded), ("8", dt.date(2021, 6, 18), None, None, loaded), ("9", dt.date(2020, 1, 3), True, 5, loaded)]
    got = H.forecast_weeks(spark, spark.createDataFrame(rows, schema), str(tmp_path), days=14).collect()
    assert len(got) == 28 and {r["store"] for r in got} == {"7", "8"}
    friday = {r["date"]: r["prediction"] for r in got if r["store"] == "7" and r["usually_open"]}
    # The mean of 60 and the five or six closed days before, then of that day too.
    assert friday == {dt.date(2021, 6, 25): 60 / 6, dt.date(2021, 7, 2): 70 / 13}
    assert H.forecast_weeks(spark, spark.createDataFrame([], schema), str(tmp_path), days=2).count() == 0
