"""What-if transforms of load history.

Every parameter may be a Python value or a Column, so the same transforms apply one parameter
set to all series, or a whole table of presets (joined in as columns) in one plan.  Per-group
statistics (day totals, series means, maxima) are window aggregates partitioned by the group
keys, which reuse the series partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.functions.holidays import is_public_holiday

KEY = "series_id"
PV_PEAK_HOUR = 13.0
PV_WIDTH_HOURS = 2.5
PV_FIRST_HOUR, PV_LAST_HOUR = 6, 20
WIND_NIGHT_UPLIFT = 0.05
WIND_NIGHT_BEFORE_HOUR = 6
DEFAULT_WIND_CF = 0.35


def _p(v, cast: str = "double") -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v).cast(cast)


def _int_array(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.array(*[F.lit(int(x)) for x in v]).cast("array<int>")


def _date_array(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.array(*[F.lit(tc.to_date_param(x)) for x in v]).cast("array<date>")


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


CAL_COLUMNS = ("_l_hour", "_l_date", "_l_weekend", "_l_hol")


def with_local_calendar(df: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Adds local hour, date, weekend and holiday flags once, for transforms to reuse."""
    wall = tc.local_wall("ts", tz)
    return (
        df.withColumn("_l_wall", wall)
        .withColumn("_l_hour", F.hour("_l_wall"))
        .withColumn("_l_date", F.to_date("_l_wall"))
        .withColumn("_l_weekend", F.weekday("_l_wall") >= 5)
        .withColumn("_l_hol", is_public_holiday(F.col("_l_date")))
        .drop("_l_wall")
    )


def _cal(df: DataFrame, tz: str) -> dict:
    if all(c in df.columns for c in CAL_COLUMNS):
        return {"hour": F.col("_l_hour"), "date": F.col("_l_date"), "weekend": F.col("_l_weekend"), "hol": F.col("_l_hol")}
    wall = tc.local_wall("ts", tz)
    date = F.to_date(wall)
    return {"hour": F.hour(wall), "date": date, "weekend": F.weekday(wall) >= 5, "hol": is_public_holiday(date)}


def scale_holiday_weekend(df, hol_mult=0.9, weekend_mult=0.95, value="y", out="y_scenario", tz=tc.DEFAULT_TZ):
    """``y * factor``: weekend hours by ``weekend_mult``, holiday hours by ``hol_mult``, both
    when a holiday falls on a weekend."""
    c = _cal(df, tz)
    weekend, holiday = c["weekend"], c["hol"]
    factor = F.when(weekend, _p(weekend_mult)).otherwise(F.lit(1.0)) * F.when(holiday, _p(hol_mult)).otherwise(
        F.lit(1.0)
    )
    return df.withColumn(out, F.col(value) * factor)


def shift_load(
    df, frac=0.1, src_hours=(18, 19, 20, 21), dst_hours=(2, 3, 4, 5), keys=KEY, value="y", out="y_scenario", tz=tc.DEFAULT_TZ
):
    """Move ``frac`` of the load of source hours to destination hours of the same local day.

    Each destination hour receives the day's taken total divided by the series' mean number
    of destination rows per day (at least 1)."""
    k = _keys(keys)
    c = _cal(df, tz)
    hour, day = c["hour"], c["date"]
    y = F.col(value)
    d = df.withColumn("_day", day).withColumn("_src", F.array_contains(_int_array(src_hours), hour)).withColumn(
        "_dst", F.array_contains(_int_array(dst_hours), hour)
    )
    per_day = Window.partitionBy(*k, "_day")
    per_key = Window.partitionBy(*k)
    taken = F.sum(F.when(F.col("_src"), _p(frac) * y)).over(per_day)
    # days with destination rows: count each day's first destination row (scalar aggregates
    # only, so no per-row copy of a set of days)
    first_dst = F.min(F.when(F.col("_dst"), F.col("ts"))).over(per_day)
    d = d.withColumn("_first_dst", F.col("_dst") & (F.col("ts") == first_dst))
    dst_days = F.sum(F.col("_first_dst").cast("long")).over(per_key)
    dst_rows = F.count_if(F.col("_dst")).over(per_key)
    divisor = F.greatest(F.lit(1.0), F.try_divide(dst_rows.cast("double"), dst_days.cast("double")))
    d = d.withColumn("_taken", taken).withColumn("_div", F.coalesce(divisor, F.lit(1.0)))
    shifted = (
        F.when(F.col("_src"), y * (1 - _p(frac)))
        .when(F.col("_dst"), y + F.coalesce(F.col("_taken"), F.lit(0.0)) / F.col("_div"))
        .otherwise(y)
    )
    return d.withColumn(out, shifted).drop("_day", "_src", "_dst", "_taken", "_div", "_first_dst")


def temp_adjust(df, delta_c=0.0, k_perc_per_c=0.015, mode="multiplicative", keys=KEY, value="y", out="y_scenario"):
    """Multiplicative: ``y * (1 + k * delta)``; any other mode adds ``mean(y) * k * delta``."""
    y = F.col(value)
    mean_y = F.avg(y).over(Window.partitionBy(*_keys(keys)))
    mult = y * (1 + _p(k_perc_per_c) * _p(delta_c))
    add = y + mean_y * _p(k_perc_per_c) * _p(delta_c)
    m = _p(mode, "string")
    return df.withColumn(out, F.when(m == "multiplicative", mult).otherwise(add))


def pv_shape(hour: Column) -> Column:
    bell = F.exp(-0.5 * F.pow((hour - PV_PEAK_HOUR) / PV_WIDTH_HOURS, 2))
    return F.when((hour >= PV_FIRST_HOUR) & (hour <= PV_LAST_HOUR), bell).otherwise(F.lit(0.0))


def synthetic_pv(df, capacity_mw=1000.0, keys=KEY, out="pv_mw", tz=tc.DEFAULT_TZ):
    """Midday bell over local hours 6-20, scaled so its maximum in the group equals capacity."""
    w = pv_shape(_cal(df, tz)["hour"])
    peak = F.col("_pv_peak") if "_pv_peak" in df.columns else F.max(w).over(Window.partitionBy(*_keys(keys)))
    return df.withColumn(out, _p(capacity_mw) * w / F.when(peak > 0, peak).otherwise(F.lit(1.0)))


def synthetic_wind(df, capacity_mw=1000.0, capacity_factor=DEFAULT_WIND_CF, out="wind_mw", tz=tc.DEFAULT_TZ):
    """Flat output with a small uplift before 06:00 local, clipped to [0, capacity]."""
    hour = _cal(df, tz)["hour"]
    uplift = F.when(hour < WIND_NIGHT_BEFORE_HOUR, F.lit(WIND_NIGHT_UPLIFT)).otherwise(F.lit(0.0))
    cf = F.least(F.lit(1.0), F.greatest(F.lit(0.0), _p(capacity_factor) + uplift))
    return df.withColumn(out, _p(capacity_mw) * cf)


def efficiency_trend(df, annual_rate=-0.01, start=None, keys=KEY, value="y", out="y_scenario", tz=tc.DEFAULT_TZ):
    """From ``start`` (a local date at midnight; default the group's first hour) on, compound
    ``(1 + annual_rate)`` per 365 days of elapsed time."""
    if start is None:
        start_ts = F.min("ts").over(Window.partitionBy(*_keys(keys)))
    elif isinstance(start, Column):
        start_ts = start
    else:
        start_ts = tc.ts_literal(tc.local_wall_to_utc(tc.to_date_param(start), tz))
    days = (F.unix_micros("ts") - F.unix_micros(start_ts)) / F.lit(86_400_000_000.0)
    y = F.col(value)
    return df.withColumn(
        out, F.when(F.col("ts") >= start_ts, y * F.pow(1 + _p(annual_rate), days / 365.0)).otherwise(y)
    )


def event_days(df, dates=(), mult=0.9, value="y", out="y_scenario", tz=tc.DEFAULT_TZ):
    """Scale the listed local dates by ``mult``."""
    y = F.col(value)
    hit = F.array_contains(_date_array(dates), _cal(df, tz)["date"])
    return df.withColumn(out, F.when(F.coalesce(hit, F.lit(False)), y * _p(mult)).otherwise(y))


def net_load(df, pv_mw=0.0, wind_mw=0.0, wind_cf=DEFAULT_WIND_CF, keys=KEY, value="y", out="y_scenario", tz=tc.DEFAULT_TZ):
    """``y - pv - wind``; each part only when its capacity is positive.  May go negative."""
    d = synthetic_pv(df, _p(pv_mw), keys, "_pv", tz)
    d = synthetic_wind(d, _p(wind_mw), _p(wind_cf), "_wind", tz)
    pv = F.when(_p(pv_mw) > 0, F.col("_pv")).otherwise(F.lit(0.0))
    wind = F.when(_p(wind_mw) > 0, F.col("_wind")).otherwise(F.lit(0.0))
    return d.withColumn(out, F.col(value) - pv - wind).drop("_pv", "_wind")


def apply_presets(series: DataFrame, presets: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Every preset applied to every series: enabled steps chained in the fixed order scale,
    shift, temperature, efficiency, events, net load (a null parameter switches a step off)."""
    keys = ["preset", KEY]
    base = with_local_calendar(series.select(KEY, "ts", F.col("y").alias("y_base")), tz)
    # per-series quantities that no preset changes are computed before the fan-out
    per_series = Window.partitionBy(KEY)
    base = base.withColumn("_first_ts", F.min("ts").over(per_series)).withColumn(
        "_pv_peak", F.max(pv_shape(F.col("_l_hour"))).over(per_series)
    )
    # Presets are paired with series, not with rows.  The rows then join by series, as they are
    # already partitioned, and the windows below need no shuffle of the multiplied rows.
    chosen = series.select(KEY).distinct().crossJoin(presets)
    df = base.join(chosen, KEY).withColumn("_v", F.col("y_base"))
    c = F.col

    def step(d: DataFrame, enabled: Column, transformed: DataFrame) -> DataFrame:
        return transformed.withColumn("_v", F.when(enabled, c("_new")).otherwise(c("_v"))).drop("_new")

    on = c("hol_mult").isNotNull() | c("weekend_mult").isNotNull()
    df = step(df, on, scale_holiday_weekend(df, F.coalesce(c("hol_mult"), F.lit(1.0)), F.coalesce(c("weekend_mult"), F.lit(1.0)), "_v", "_new", tz))
    on = c("shift_frac").isNotNull()
    df = step(df, on, shift_load(df, F.coalesce(c("shift_frac"), F.lit(0.0)), F.coalesce(c("src_hours"), F.array().cast("array<int>")), F.coalesce(c("dst_hours"), F.array().cast("array<int>")), keys, "_v", "_new", tz))
    on = c("delta_c").isNotNull()
    df = step(df, on, temp_adjust(df, c("delta_c"), F.coalesce(c("k_perc_per_c"), F.lit(0.015)), F.coalesce(c("temp_mode"), F.lit("multiplicative")), keys, "_v", "_new"))
    on = c("annual_rate").isNotNull()
    eff_start = F.coalesce(tc.wall_to_instant(c("efficiency_start").cast("timestamp_ntz"), tz), c("_first_ts"))
    df = step(df, on, efficiency_trend(df, c("annual_rate"), eff_start, keys, "_v", "_new", tz))
    on = c("event_dates").isNotNull()
    df = step(df, on, event_days(df, F.coalesce(c("event_dates"), F.array().cast("array<date>")), F.coalesce(c("event_mult"), F.lit(0.9)), "_v", "_new", tz))
    on = c("pv_mw").isNotNull() | c("wind_mw").isNotNull()
    df = step(df, on, net_load(df, F.coalesce(c("pv_mw"), F.lit(0.0)), F.coalesce(c("wind_mw"), F.lit(0.0)), F.coalesce(c("wind_cf"), F.lit(DEFAULT_WIND_CF)), keys, "_v", "_new", tz))
    return df.select("preset", KEY, "ts", "y_base", c("_v").alias("y_scenario"))


def scenario_impact(applied: DataFrame) -> DataFrame:
    """Peak change and energy change (MWh on hourly rows) per preset and series."""
    both = F.col("y_scenario").isNotNull() & F.col("y_base").isNotNull()
    return applied.groupBy("preset", KEY).agg(
        (F.max("y_scenario") - F.max("y_base")).alias("peak_change_mw"),
        F.sum(F.when(both, F.col("y_scenario") - F.col("y_base"))).alias("energy_change_mwh"),
    )



def special_day_factors(series: DataFrame, days: DataFrame, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    """How much special days raise or lower a series' load, per ``kind``: the load of their hours divided
    by the usual load, which is the mean of the same hour one week before and after.

    ``days`` has ``day`` (a local date), ``kind`` and ``region``; days of one region are left out, case
    and outer white space of the kind don't matter.  Hours of other special days are never usual.
    ``series`` holds every hour of its span.
    """
    kind = F.lower(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    special = days.where("region is null").select(F.col("day").alias("_day"), kind.alias("kind")).groupBy("_day").agg(F.collect_set("kind").alias("_kinds"))
    marked = series.select(key, "ts", "y", tc.local_date("ts", tz).alias("_day")).join(special, "_day", "left")
    plain = F.when(F.col("_kinds").isNull(), F.col("y"))
    w = Window.partitionBy(key).orderBy("ts")
    around = F.filter(F.array(F.lag(plain, 168).over(w), F.lead(plain, 168).over(w)), lambda x: x.isNotNull())
    usual = F.aggregate(around, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(around), F.lit(0))
    usable = marked.withColumn("_usual", usual).where("_kinds is not null and y is not null and _usual is not null")
    return usable.select(key, "_day", "y", "_usual", F.explode("_kinds").alias("kind")).groupBy(key, "kind").agg(
        F.count_distinct("_day").alias("days"), F.try_divide(F.sum("y"), F.sum("_usual")).alias("factor")
    )
