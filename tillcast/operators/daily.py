"""Daily pre-aggregation and trailing calendar-day windows.

Facts arrive as many rows per key and day (re-sent rows, partial loads, a web
shop with dozens of rows a day).  Every calendar-day window in the jobs only
needs per-day sums and counts, so facts are first folded to one row per key
and day (a partial, map-side-combined aggregation), and the windows then run
over that daily series.  A window partition thus holds one row per calendar
day of one key, whatever the number of fact rows, which keeps every window
task bounded even when a single key carries a large share of the facts.

Wide frames are evaluated as the difference of two running sums: Spark
re-aggregates a moving frame for every row (O(days x span)), while a frame
starting at UNBOUNDED PRECEDING is updated incrementally (O(days)).  The
per-day sums of sales and counts are integral or DECIMAL, so their difference
is exact; the terms of the trend slope are doubles.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.calendar import epoch_day
from tillcast.sources.tables import stored

DAY = "_dn"  # epoch-day column of a daily table

# Frames spanning more days than this use running-sum differences.
SLIDING_MAX_DAYS = 14


def day_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(DAY)


def frame(keys: list[str], lo: int, hi: int) -> WindowSpec:
    """Rows of the same key dated from day+lo to day+hi (calendar days)."""
    return day_window(keys).rangeBetween(lo, hi)


def trailing(keys: list[str], n: int) -> WindowSpec:
    """The previous ``n`` calendar days, the day itself excluded."""
    return frame(keys, -n, -1)


def _bound_name(b: int) -> str:
    return f"m{-b}" if b < 0 else f"p{b}"


class FrameSums:
    """Collects frame sums over a daily series and evaluates each distinct
    window expression once.

    Ask for columns (``mean``, ``total``, ``std``, ...); they return
    expressions over helper columns.  ``apply`` adds the helper window
    columns to the daily table, after which the expressions can be
    evaluated, and ``finish`` drops the helpers.
    """

    def __init__(self, keys: list[str], prefix: str = "_w"):
        self.keys = keys
        self.prefix = prefix
        self.exprs: dict[str, Column] = {}

    def _add(self, name: str, expr: Column) -> Column:
        full = f"{self.prefix}_{name}"
        if full not in self.exprs:
            self.exprs[full] = expr
        return F.col(full)

    def running(self, col: str, source: Column | None, upper: int) -> Column:
        """Sum of ``col`` over every row of the key dated up to day+upper."""
        c = source if source is not None else F.col(col)
        spec = day_window(self.keys).rangeBetween(Window.unboundedPreceding, upper)
        return self._add(f"run_{col}_{_bound_name(upper)}", F.sum(c).over(spec))

    def sliding(self, col: str, source: Column | None, lo: int, hi: int) -> Column:
        c = source if source is not None else F.col(col)
        name = f"sl_{col}_{_bound_name(lo)}_{_bound_name(hi)}"
        return self._add(name, F.sum(c).over(frame(self.keys, lo, hi)))

    def total(self, col: str, lo: int, hi: int, source: Column | None = None, zero: Column | None = None) -> Column:
        """Sum over day+lo .. day+hi, 0 for an empty frame."""
        z = zero if zero is not None else F.lit(0)
        if hi - lo <= SLIDING_MAX_DAYS:
            return F.coalesce(self.sliding(col, source, lo, hi), z)
        return F.coalesce(self.running(col, source, hi), z) - F.coalesce(self.running(col, source, lo - 1), z)

    def mean(self, sum_col: str, count_col: str, lo: int, hi: int) -> Column:
        """Mean of the values behind per-day sum/count pairs; NULL without values."""
        return F.try_divide(
            self.total(sum_col, lo, hi).cast("double"),
            self.total(count_col, lo, hi).cast("double"),
        )

    def history_mean(self, sum_col: str, count_col: str) -> Column:
        """Mean over every earlier day of the key."""
        return F.try_divide(
            self.running(sum_col, None, -1).cast("double"),
            self.running(count_col, None, -1).cast("double"),
        )

    def std(self, count_col: str, sum_col: str, sq_col: str, lo: int, hi: int) -> Column:
        """Sample standard deviation from per-day count, sum and sum of squares;
        ``n*q - s*s`` is exact in DECIMAL.  NULL below two values."""
        dec = "decimal(38,0)"
        n = self.total(count_col, lo, hi)
        s = self.total(sum_col, lo, hi).cast(dec)
        q = self.total(sq_col, lo, hi, zero=F.lit(0).cast(dec))
        num = n.cast(dec) * q - s * s
        var = F.try_divide(num.cast("double"), n.cast("double") * (n.cast("double") - F.lit(1.0)))
        return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.exprs) if self.exprs else df

    def finish(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.exprs)


def with_frame_columns(
    daily: DataFrame, keys: list[str], build: Callable[[FrameSums], dict[str, Column]]
) -> DataFrame:
    """Add the columns ``build(FrameSums) -> {name: Column}`` to a daily table."""
    sums = FrameSums(keys)
    cols = build(sums)
    if not cols:
        return daily
    return sums.finish(sums.apply(daily).withColumns(cols))


def trailing_ols_slopes(
    daily: DataFrame, keys: list[str], spans: Mapping[str, int], count_col: str, sum_col: str
) -> DataFrame:
    """Least-squares slope of the value on the day number over trailing frames.

    Per day: ``c`` values with sum ``s`` at day ``d``.  Over a frame,
    slope = (N*Sdy - Sd*Sy) / (N*Sdd - Sd^2), every sum exact in DECIMAL.
    NULL when fewer than two distinct days carry a value.
    """
    dec = "decimal(38,0)"
    d = F.col(DAY).cast(dec)
    c = F.col(count_col).cast(dec)
    s = F.col(sum_col).cast(dec)
    zero = F.lit(0).cast(dec)

    def build(w: FrameSums) -> dict[str, Column]:
        out = {}
        for name, n in spans.items():
            nn = w.total("ols_c", -n, -1, c, zero)
            sd = w.total("ols_cd", -n, -1, c * d, zero)
            sy = w.total("ols_s", -n, -1, s, zero)
            sdd = w.total("ols_cdd", -n, -1, c * d * d, zero)
            sdy = w.total("ols_sd", -n, -1, s * d, zero)
            days = w.total("ols_days", -n, -1, F.when(F.col(count_col) > 0, F.lit(1)).otherwise(F.lit(0)))
            num = nn * sdy - sd * sy
            den = nn * sdd - sd * sd
            out[name] = F.when(days >= 2, F.try_divide(num.cast("double"), den.cast("double")))
        return out

    return with_frame_columns(daily, keys, build)


def trailing_mean_slopes(
    daily: DataFrame,
    keys: list[str],
    spans: Mapping[str, int],
    rows_col: str,
    count_col: str,
    sum_col: str,
) -> DataFrame:
    """Covariance-over-variance ratio built from each frame row's own trailing means.

    For a row q with frame F(q): md(q) is the mean day number over F(q) and
    my(q) the mean value over F(q).  The result for row r is
    mean_{q in F(r)} (d_q - md(q)) (y_q - my(q)) / mean_{q in F(r)} (d_q - md(q))^2,
    each mean skipping undefined terms.  Rows of one key and day share md and
    my, so both passes run on the daily series: pass one gives md and my per
    day, pass two sums the per-day terms.  Reaches up to 2n days back.
    """
    rows = F.col(rows_col)
    d = F.col(DAY).cast("double")

    def first(w: FrameSums) -> dict[str, Column]:
        out = {}
        for name, n in spans.items():
            out[f"_md_{name}"] = F.try_divide(
                w.total("ms_rd", -n, -1, rows * F.col(DAY).cast("long")).cast("double"),
                w.total(rows_col, -n, -1).cast("double"),
            )
            out[f"_my_{name}"] = w.mean(sum_col, count_col, -n, -1)
        return out

    df = with_frame_columns(daily, keys, first)
    terms = {}
    for name in spans:
        md, my = F.col(f"_md_{name}"), F.col(f"_my_{name}")
        dev = d - md
        has_a = md.isNotNull() & my.isNotNull() & (F.col(count_col) > 0)
        has_b = md.isNotNull()
        term_a = dev * (F.col(sum_col).cast("double") - F.col(count_col).cast("double") * my)
        terms[f"_ta_{name}"] = F.when(has_a, term_a).otherwise(F.lit(0.0))
        terms[f"_na_{name}"] = F.when(has_a, F.col(count_col)).otherwise(F.lit(0))
        terms[f"_tb_{name}"] = F.when(has_b, rows.cast("double") * dev * dev).otherwise(F.lit(0.0))
        terms[f"_nb_{name}"] = F.when(has_b, rows).otherwise(F.lit(0))
    df = df.withColumns(terms)

    def second(w: FrameSums) -> dict[str, Column]:
        out = {}
        for name, n in spans.items():
            a = F.try_divide(w.total(f"_ta_{name}", -n, -1), w.total(f"_na_{name}", -n, -1).cast("double"))
            b = F.try_divide(w.total(f"_tb_{name}", -n, -1), w.total(f"_nb_{name}", -n, -1).cast("double"))
            out[name] = F.when(b != 0, F.try_divide(a, b))
        return out

    df = with_frame_columns(df, keys, second)
    helpers = [c for name in spans for c in (f"_md_{name}", f"_my_{name}")] + list(terms)
    return df.drop(*helpers)


def frame_medians(day: list[int], value: list[float], days: list[int], n: int) -> list[float | None]:
    """The median of the values in the ``n`` days before each of ``days``; None without values.

    ``day`` (of each value) and ``days`` are in order.  The frame stays sorted
    while values come and go, so a longer frame costs hardly more.
    """
    frame: list[float] = []
    found = []
    come = gone = 0
    for at in days:
        while come < len(day) and day[come] < at:
            insort(frame, value[come])
            come += 1
        while gone < come and day[gone] < at - n:
            del frame[bisect_left(frame, value[gone])]
            gone += 1
        middle = len(frame) // 2
        found.append((frame[middle] + frame[-middle - 1]) / 2 if frame else None)
    return found


def trailing_median(
    facts: DataFrame,
    keys: list[str],
    date: str,
    value: str,
    spans: Mapping[str, int],
    hot_rows: int = 50_000,
) -> DataFrame:
    """Exact trailing medians of ``value`` per key and day; NULL or no row for a frame without values.

    Facts are folded to a per-day histogram (key, day, value, count).  A key of
    up to ``hot_rows`` facts is one group, whose frames slide from day
    to day.  Larger keys are spread over tasks by value bands, which gives the
    same medians.
    """
    dated = facts.where(F.col(date).isNotNull()).withColumn(DAY, epoch_day(F.col(date)))
    hist = stored(dated.groupBy(*keys, DAY, value).agg(F.count(F.lit(1)).alias("_freq")), "histogram")
    hot = hist.groupBy(*keys).agg(F.sum("_freq").alias("_rows")).where(F.col("_rows") > hot_rows).select(*keys)
    fields = {f.name: f.dataType.simpleString() for f in hist.schema.fields}
    schema = ", ".join([*[f"`{c}` {fields[c]}" for c in [*keys, DAY]], *[f"`{out}` double" for out in spans]])

    def of_key(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(DAY)
        days = rows[DAY].unique().tolist()
        known = rows[rows[value].notna()]
        known = known.loc[known.index.repeat(known["_freq"])]
        day, values = known[DAY].tolist(), known[value].astype("float64").tolist()
        found = {out: pd.Series(frame_medians(day, values, days, n), dtype="float64") for out, n in spans.items()}
        return pd.DataFrame({**{c: rows[c].iloc[0] for c in keys}, DAY: days, **found})

    def by_window(part: DataFrame) -> DataFrame:
        return part.groupBy(*keys).applyInPandas(of_key, schema)

    if hot.isEmpty():
        found = by_window(hist)
    else:
        found = by_window(hist.join(hot, keys, "left_anti")).unionByName(banded_medians(hist.join(hot, keys), keys, value, spans))
    return found.select(*keys, F.date_from_unix_date(DAY).alias(date), *[F.nanvl(out, F.lit(None)).alias(out) for out in spans])


def banded_medians(hist: DataFrame, keys: list[str], value: str, spans: Mapping[str, int], bands: int = 24) -> DataFrame:
    """Exact trailing medians from a per-day histogram with counts ``_freq``, in two steps.

    The values of a key are cut into ``bands`` of about equal size.  Running
    counts per band tell which band holds the middle values of each day's
    frame; only the values of that band are then ranked.  Every step is spread
    over key and band or key and day, so no task holds a key's whole history.
    Days whose frame has no value are left out, as are rows of a NULL key.
    """
    known = hist.where(F.col(value).isNotNull())
    cuts = known.groupBy(*keys).agg(F.percentile_approx(value, [i / bands for i in range(1, bands)], 1000).alias("_cuts"))
    band = F.size(F.filter("_cuts", lambda cut: cut <= F.col(value)))
    banded = known.join(cuts, keys).select(*keys, DAY, value, "_freq", band.alias("_band"))

    every_band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    grid = hist.select(*keys, DAY).distinct().select(*keys, DAY, every_band.alias("_band"), F.lit(0).cast("long").alias("_freq"))
    counts = banded.select(*keys, DAY, "_band", "_freq").union(grid).groupBy(*keys, "_band", DAY).agg(F.sum("_freq").alias("_n"))
    counts = with_frame_columns(counts, [*keys, "_band"], lambda w: {f"_n{n}": w.total("_n", -n, -1) for n in spans.values()})
    day = Window.partitionBy(*keys, DAY)
    upto = day.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    for n in spans.values():
        counts = counts.withColumns({f"_upto{n}": F.sum(f"_n{n}").over(upto), f"_all{n}": F.sum(f"_n{n}").over(day)})
    frames = [
        F.struct(F.lit(n).alias("span"), (F.col(f"_upto{n}") - F.col(f"_n{n}")).alias("before"), F.col(f"_upto{n}").alias("upto"),
                 F.expr(f"(_all{n} + 1) div 2").alias("low"), F.expr(f"_all{n} div 2 + 1").alias("high"))
        for n in spans.values()
    ]
    middle = counts.select(*keys, F.col(DAY).alias("_at"), "_band", F.explode(F.array(*frames)).alias("_f"))
    middle = middle.where("_f.upto > _f.before and _f.upto >= _f.low and _f.before < _f.high")

    # Frames meet values by stretches of days, so a day is paired with little outside its frame.
    width = min(spans.values())
    stretches = F.expr(f"sequence(floor((_at - _f.span) / {width}), floor((_at - 1) / {width}))")
    met = middle.withColumn("_part", F.explode(stretches)).join(
        banded.withColumn("_part", F.floor(F.col(DAY) / width)), [*keys, "_band", "_part"]
    )
    met = met.where(f"{DAY} >= _at - _f.span and {DAY} < _at")
    values = met.groupBy(*keys, "_at", "_f", "_band", value).agg(F.sum("_freq").alias("_freq"))
    smaller = Window.partitionBy(*keys, "_at", "_f", "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("_rank", F.col("_f.before") + F.sum("_freq").over(smaller))

    def middle_value(n: int, rank: str) -> Column:
        return F.min(F.when((F.col("_f.span") == n) & (F.col("_rank") >= F.col(f"_f.{rank}")), F.col(value)))

    meds = [((middle_value(n, "low").cast("double") + middle_value(n, "high")) / 2).alias(out) for out, n in spans.items()]
    return ranked.groupBy(*keys, F.col("_at").alias(DAY)).agg(*meds)
