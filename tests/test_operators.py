"""Hand-checked cases and brute-force comparisons for the generic operators.

All inputs are small rows built here; some are deliberately odd (NULL dates,
repeated keys, same-day repeats)."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tillcast.functions.parsing import parse_int, typed_ok
from tillcast.operators.daily import trailing_median
from tillcast.operators.joins import asof_join
from tillcast.operators.latest import latest_per_key
from tillcast.plans import features as X
from tillcast.schemas import RECORD

EPOCH = dt.date(1970, 1, 1)
FACT_SCHEMA = (
    "id BIGINT, store STRING, dayofweek INT, date DATE, sales INT, customers INT, open BOOLEAN, "
    "promo BOOLEAN, schoolholiday BOOLEAN, stateholiday STRING, event_timestamp TIMESTAMP_NTZ"
)


def fact(i, store, day, sales, customers=1, open_=True, promo=False, school=False, state="0"):
    date = None if day is None else EPOCH + dt.timedelta(days=day)
    return (i, store, 1, date, sales, customers, open_, promo, school, state, dt.datetime(2020, 1, 1))


@pytest.fixture()
def hand_facts(spark):
    rows = [fact(i, "s", d, y) for i, (d, y) in enumerate([(1, 10), (2, 20), (3, 0), (5, 50), (100, 70)], start=1)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_trailing_frames_hand_case(hand_facts):
    means = by_id(X.trailing_sales_means(hand_facts), "rolling_avg_sales_90")
    stds = by_id(X.trailing_sales_deviation(hand_facts), "rolling_std_sales_90")
    meds = by_id(X.trailing_sales_median(hand_facts), "median_sales_90")
    slopes = by_id(X.trailing_trend_slope(hand_facts), "linmod_quarterly")
    ols = by_id(X.trailing_trend_ols(hand_facts), "ols_slope_90")
    expect = {
        1: (None, None, None, None, None),
        2: (10, None, 10, None, None),
        3: (15, 7.0711, 15, 10, 10),
        4: (10, 10, 10, -3.8462, -5),
        5: (None, None, None, None, None),
    }
    for i, (m, s, md, sl, o) in expect.items():
        assert approx(means[i], m) and approx(stds[i], s) and approx(meds[i], md)
        assert approx(slopes[i], sl) and approx(ols[i], o), (i, slopes[i], ols[i])


def test_median_of_a_dominant_store_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [("big", rng.randrange(700), rng.choice([0, 0, 5, rng.randrange(1000), None])) for _ in range(5000)]
    rows += [("small", rng.randrange(700), rng.randrange(50)) for _ in range(60)] + [("big", None, 7), ("none", 3, None), ("none", 4, None)]
    table = spark.createDataFrame([(s, None if d is None else EPOCH + dt.timedelta(days=d), y) for s, d, y in rows], "store STRING, date DATE, sales INT")
    got = trailing_median(table, ["store"], "date", "sales", {"m90": 90, "m365": 365}, hot_rows=500).collect()
    told = {(r["store"], (r["date"] - EPOCH).days): (r["m90"], r["m365"]) for r in got}
    assert len(told) == len(got)
    for store, day in {(s, d) for s, d, _ in rows if d is not None}:
        frames = [[y for s, d, y in rows if s == store and d is not None and day - n <= d < day and y is not None] for n in (90, 365)]
        assert told.get((store, day), (None, None)) == tuple(statistics.median(f) if f else None for f in frames)


def test_calendar_day_features_hand_case(spark):
    rows = [
        fact(1, "s", 0, 100, 10, promo=True), fact(2, "s", 0, 300, 10), fact(3, "s", 1, None, 5, open_=False),
        fact(4, "s", 30, 50, 0, promo=True), fact(5, "s", 365, 600, 20), fact(6, "s", None, 9, 1), fact(7, "t", 1, 8, 2),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    lags = {r["id"]: tuple(r)[1:] for r in X.lag_by_days(facts).collect()}
    assert lags[3] == (1.0, None, None, None) and lags[6] == (None,) * 4 and lags[7] == (None,) * 4
    # Day 0 lies 30 and 365 days back; its two rows sold 200 on average.
    assert lags[4][1:3] == (200.0, None) and lags[5][1:3] == (None, 200.0)
    past = {r["id"]: tuple(r)[1:] for r in X.past_only_store_means(facts).collect()}
    assert past[1] == past[6] == past[7] == (None, None, None)
    assert past[3] == (1.0, 20.0, 100.0)
    assert approx(past[4][0], 2 / 3) and past[4][1:] == (20.0, 100.0)
    assert past[5][0] == 0.75 and past[5][2] == 75.0
    promo = by_id(X.trailing_promo_means(facts), "prevquarter_dps_med")
    assert promo == {1: None, 2: None, 3: 100.0, 4: 100.0, 5: None, 6: None, 7: None}


def test_yoy_trend_hand_case(spark):
    # One row a day with sales equal to the day: the yearly mean 365 rows earlier is 365 less once frames are full.
    facts = spark.createDataFrame([fact(i, "s", i, i) for i in range(735)], FACT_SCHEMA)
    trend = by_id(X.yoy_trend(facts), "yoy_trend")
    assert trend[365] is None and trend[734] == 365.0
    assert trend[366] == 366 - 183 - 0.0


def test_flags_and_closure(spark):
    rows = [fact(1, "s", 1, 5, open_=None, state="a"), fact(2, "s", 2, 5, state="t")]
    flags = X.daily_flags(spark.createDataFrame(rows, FACT_SCHEMA)).orderBy("id").collect()
    assert (flags[0]["open_flag"], flags[0]["closurefeat"], flags[0]["stateholiday_flag"]) == (0, 1, 0)
    assert (flags[1]["stateholiday_flag"], flags[1]["holiday_flag"]) == (1, 1)


def test_calendar_is_zone_free(spark):
    days = [(dt.date(2015, 7, 31) - EPOCH).days, (dt.date(2015, 8, 1) - EPOCH).days, (dt.date(2016, 1, 1) - EPOCH).days]
    facts = spark.createDataFrame([fact(i, "s", d, 1) for i, d in enumerate(days)], FACT_SCHEMA)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            cal = X.calendar_features(facts).orderBy("id").collect()
            assert cal[0]["date_num"] == 16647
            assert cal[1]["dayofweek"] == 7
            assert (cal[2]["week"], cal[2]["year"]) == (53, 2016)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_competition_edges(spark):
    facts = spark.createDataFrame([fact(1, "a", 18000, 1), fact(2, "b", 18000, 1)], FACT_SCHEMA)
    prof = spark.createDataFrame(
        [("a", "a", "a", 0, 13, 2010, False, None, None, None, "BY"), ("b", "a", "a", 100, 1, 1900, False, None, None, None, "BY")],
        "store STRING, storetype STRING, assortment STRING, competitiondistance INT, competitionopensincemonth INT, "
        "competitionopensinceyear INT, promo2 BOOLEAN, promo2sinceweek INT, promo2sinceyear INT, promointerval STRING, "
        "storestate STRING",
    )
    out = {r["id"]: r for r in X.competition_features(facts, prof).collect()}
    assert out[1]["daysincompetition"] is None and out[1]["rnd_competitiondistance"] is None
    assert out[2]["daysincompetition"] == (EPOCH + dt.timedelta(days=18000) - dt.date(1900, 1, 1)).days
    assert out[2]["rnd_competitiondistance"] == 5.0


def test_last_day_has_null_next_week(hand_facts):
    out = by_id(X.holiday_window_counts(hand_facts), "holidays_nextweek")
    assert out[5] is None and out[1] == 0


def test_wire_int_parsing(spark):
    df = spark.createDataFrame([("",), ("1",), ("1.0",), (" 7 ",), ("NA",)], "v STRING")
    got = df.select(parse_int(F.nullif("v", F.lit(""))).alias("p"), typed_ok(F.nullif("v", F.lit("")), RECORD.struct["sales"].dataType).alias("ok")).collect()
    assert [(r["p"], r["ok"]) for r in got] == [(None, True), (1, True), (None, False), (7, True), (None, False)]


def _random_facts(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        store = rnd.choice(["hot", "hot", "hot", "a", "b", " a", "0a"])
        day = None if rnd.random() < 0.02 else rnd.randint(0, 60)
        sales = None if rnd.random() < 0.05 else rnd.randint(0, 100)
        rows.append(fact(rnd.randint(0, 10**9) * 10 + i % 10, store, day, sales, open_=rnd.choice([True, False, None])))
    ids = set()
    uniq = []
    for r in rows:
        if r[0] not in ids:
            ids.add(r[0])
            uniq.append(r)
    return spark.createDataFrame(uniq, FACT_SCHEMA)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    feats = [
        (rnd.choice(["k1", "k1", "k2"]), base + dt.timedelta(hours=rnd.randint(0, 400)), base + dt.timedelta(hours=rnd.randint(0, 5)),
         None if rnd.random() < 0.2 else float(rnd.randint(0, 9)))
        for _ in range(300)
    ]
    spine = [(i, rnd.choice(["k1", "k2", "k3", None]), base + dt.timedelta(hours=rnd.randint(-20, 450))) for i in range(200)]
    fdf = spark.createDataFrame(feats, "k STRING, ts TIMESTAMP_NTZ, created TIMESTAMP_NTZ, v DOUBLE")
    sdf = spark.createDataFrame(spine, "rid INT, k STRING, ts TIMESTAMP_NTZ")
    ttl = dt.timedelta(hours=50)
    got = {r["rid"]: r["v"] for r in asof_join(sdf, fdf, "k", "ts", "ts", ["v"], ttl, ["created"], bucket_days=1).collect()}
    for rid, k, ts in spine:
        cands = [f for f in feats if f[0] == k and ts - ttl <= f[1] <= ts]
        want = max(cands, key=lambda f: (f[1], f[2], -1 if f[3] is None else f[3]))[3] if cands else None
        assert got[rid] == want, (rid, got[rid], want)


def test_latest_per_key_keeps_newest_nulls(spark):
    rows = [("a", 1, 1, 5.0), ("a", 2, 1, None), ("a", 2, 0, 7.0), ("b", 1, 1, 3.0)]
    df = spark.createDataFrame(rows, "k STRING, ts INT, created INT, v DOUBLE")
    out = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["ts", "created"], ["v"]).collect()}
    assert out == {"a": None, "b": 3.0}


def test_feature_plan_has_no_python_or_cartesian(spark, sf0001):
    from tillcast.plans import retail as R

    df = X.features_full(R.facts(spark, sf0001), R.profiles(spark, sf0001), R.weather(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_tagged_aligns_headers(spark, tmp_path):
    from tillcast.sources.csv import scan_tagged

    # Made-up state files: the second lacks the 'events' column.
    (tmp_path / "Bayern.csv").write_text("date,maxTemperatureC,events\n2020-01-01,5,Rain\n2020-01-02,7,\n")
    (tmp_path / "Hamburg.csv").write_text("date,maxTemperatureC\n2020-01-01,3\n")
    (tmp_path / "notes.txt").write_text("not a csv\n")
    rows = scan_tagged(spark, str(tmp_path)).select("file_name", "date", "events").collect()
    got = sorted((r["file_name"], str(r["date"]), r["events"]) for r in rows)
    assert got == [("Bayern.csv", "2020-01-01", "Rain"), ("Bayern.csv", "2020-01-02", None), ("Hamburg.csv", "2020-01-01", None)]


def test_fail_mode_refuses_broken_batches(spark, sf0001, tmp_path):
    from tillcast.schemas import RECORD
    from tillcast.sources.tables import read_table
    from tillcast.sources.topics import append_messages, stream_topic
    from tillcast.streaming.ingest import ingest_stream

    bus = str(tmp_path / "bus")
    append_messages(read_table(spark, sf0001, "topic_messages"), bus)
    stream = stream_topic(spark, bus, "Record")
    with pytest.raises(Exception, match="breaks table rules"):
        ingest_stream(stream, RECORD, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp"),
                      id_col="id", stamp_col="event_timestamp", on_error="fail")
