"""Data-quality report per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.series import KEY


def duplicate_counts(hourly: DataFrame, key: str = KEY) -> DataFrame:
    """Landed rows minus distinct reading instants per series, from :func:`hourly_stats` output."""
    return hourly.groupBy(key).agg((F.sum("n_raw") - F.sum("n_readings")).cast("long").alias("duplicates_total"))


def data_quality(
    series: DataFrame,
    duplicates: DataFrame,
    as_of,
    last_days: int = 90,
    tz: str = tc.DEFAULT_TZ,
    key: str = KEY,
) -> DataFrame:
    """Freshness, recent missing hours and duplicate readings per series.

    The recent window includes both ends (``L - last_days`` days up to the last hour ``L``);
    hours before a series' first row are not counted as missing.
    """
    last = series.groupBy(key).agg(F.max("ts").alias("_L"))
    win = series.join(last, key).where(
        (F.col("ts") >= tc.plus_hours(F.col("_L"), -24 * int(last_days))) & (F.col("ts") <= F.col("_L"))
    )
    missing = win.groupBy(key).agg(F.count_if(F.col("y").isNull()).alias("missing_last"))
    expected = 24 * int(last_days)
    return (
        last.join(missing, key, "left")
        .join(duplicates, key, "left")
        .select(
            key,
            tc.local_wall("_L", tz).alias("last_local"),
            tc.hours_between(tc.ts_literal(as_of), F.col("_L")).alias("lag_hours"),
            F.coalesce("missing_last", F.lit(0)).cast("long").alias("missing_last"),
            F.lit(expected).cast("long").alias("expected_last"),
            (100.0 * (1.0 - F.coalesce("missing_last", F.lit(0)) / F.lit(float(max(expected, 1))))).alias(
                "coverage_last_pct"
            ),
            F.coalesce("duplicates_total", F.lit(0)).cast("long").alias("duplicates_total"),
            F.lit(tz).alias("timezone"),
            F.lit(int(last_days)).cast("int").alias("window_days"),
        )
    )


def data_quality_from_hourly(
    hourly: DataFrame, as_of, last_days: int = 90, tz: str = tc.DEFAULT_TZ, key: str = KEY
) -> DataFrame:
    """:func:`data_quality` in one pass over :func:`hourly_stats` output.

    Each series' days are reduced to one number with a bit for every hour that has a value, so a task
    holds days instead of hours.  Hours without a row are missing too."""
    known = F.col("y").isNotNull()
    days = hourly.groupBy(key, F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).alias("_day")).agg(
        F.coalesce(F.bit_or(F.when(known, F.call_function("shiftleft", F.lit(1), F.hour("ts")))), F.lit(0)).alias("_hours"),
        F.max(F.when(known, F.col("ts"))).alias("_value"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_end"),
        (F.sum("n_raw") - F.sum("n_readings")).alias("_dups"),
    )
    # untrimmed: readings in trailing unpublished hours still count as duplicates; the series' last
    # hour is its last hour with a value (its last row when it has none)
    whole = Window.partitionBy(key)
    g = days.withColumn("_L", F.coalesce(F.max("_value").over(whole), F.max("_end").over(whole)))
    begin = tc.plus_hours("_L", -24 * int(last_days))
    ahead = F.col("_day") - F.floor(F.unix_micros(begin) / F.lit(86_400_000_000))
    inside = F.when(ahead > 0, F.col("_hours")).when(ahead == 0, F.call_function("shiftright", F.col("_hours"), F.hour(begin)))
    agg = g.groupBy(key).agg(
        F.max("_L").alias("_L"),
        (tc.hours_between(F.max("_L"), F.greatest(F.min("_first"), F.max(begin))) + 1 - F.coalesce(F.sum(F.bit_count(inside)), F.lit(0))).alias("missing_last"),
        F.sum("_dups").alias("_dups"),
    )
    expected = 24 * int(last_days)
    return agg.select(
        key,
        tc.local_wall("_L", tz).alias("last_local"),
        tc.hours_between(tc.ts_literal(as_of), F.col("_L")).alias("lag_hours"),
        F.col("missing_last").cast("long").alias("missing_last"),
        F.lit(expected).cast("long").alias("expected_last"),
        (100.0 * (1.0 - F.col("missing_last") / F.lit(float(max(expected, 1))))).alias("coverage_last_pct"),
        F.coalesce("_dups", F.lit(0)).cast("long").alias("duplicates_total"),
        F.lit(tz).alias("timezone"),
        F.lit(int(last_days)).cast("int").alias("window_days"),
    )
