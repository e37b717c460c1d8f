"""Calendar attributes of hourly rows, in local civil time.

Holiday membership is a column expression (:func:`voltline.functions.holidays.is_public_holiday`),
so no holiday table is joined and nothing is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.functions.holidays import holiday_table, is_public_holiday
from voltline.operators.series import KEY


def is_weekend(ts, tz: str = tc.DEFAULT_TZ) -> Column:
    return tc.local_weekday(ts, tz) >= 5


def is_holiday(ts, tz: str = tc.DEFAULT_TZ) -> Column:
    return is_public_holiday(tc.local_date(ts, tz))


def calendar_columns(series: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Local ``dow`` (Monday 0), ``hour``, ``month``, ``is_hol`` and ``h_w = 24*dow + hour``."""
    wall = tc.local_wall("ts", tz)
    return (
        series.withColumn("_wall", wall)
        .withColumn("dow", F.weekday("_wall").cast("int"))
        .withColumn("hour", F.hour("_wall").cast("int"))
        .withColumn("month", F.month("_wall").cast("int"))
        .withColumn("is_hol", is_public_holiday(F.to_date("_wall")))
        .withColumn("h_w", (24 * F.col("dow") + F.col("hour")).cast("int"))
        .drop("_wall")
    )


CYCLIC_COLUMNS = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "is_weekend", "is_holiday"]


def cyclic_columns(ts, tz: str = tc.DEFAULT_TZ) -> list[Column]:
    """Sine/cosine of local hour, weekday and month plus 0/1 weekend and holiday flags."""
    wall = tc.local_wall(ts, tz)
    hour = F.hour(wall)
    dow = F.weekday(wall)
    month = F.month(wall)
    two_pi = 2.0 * math.pi
    return [
        F.sin(two_pi * hour / 24.0).alias("hour_sin"),
        F.cos(two_pi * hour / 24.0).alias("hour_cos"),
        F.sin(two_pi * dow / 7.0).alias("dow_sin"),
        F.cos(two_pi * dow / 7.0).alias("dow_cos"),
        F.sin(two_pi * (month - 1) / 12.0).alias("month_sin"),
        F.cos(two_pi * (month - 1) / 12.0).alias("month_cos"),
        (dow >= 5).cast("int").alias("is_weekend"),
        is_public_holiday(F.to_date(wall)).cast("int").alias("is_holiday"),
    ]


def cyclic_features(series: DataFrame, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    return series.select(key, "ts", *cyclic_columns(F.col("ts"), tz))


def exog_flags(series: DataFrame, H: int = 24, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    """0/1 weekend and holiday regressors for every grid hour and the next ``H`` hours."""
    past = series.select(key, "ts", F.lit(False).alias("is_future"))
    future = (
        series.groupBy(key)
        .agg(F.max("ts").alias("_T"))
        .select(key, F.explode(F.sequence(F.lit(1), F.lit(int(H)))).alias("_h"), "_T")
        .select(key, tc.plus_hours("_T", F.col("_h")).alias("ts"), F.lit(True).alias("is_future"))
    )
    rows = past.unionByName(future) if H > 0 else past
    return rows.select(
        key,
        "ts",
        "is_future",
        is_weekend("ts", tz).cast("int").alias("is_weekend"),
        is_holiday("ts", tz).cast("int").alias("is_hol"),
    )


def holiday_calendar(series: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Nationwide holidays of every local year present in ``series``."""
    return holiday_table(series.select(F.year(tc.local_wall("ts", tz)).alias("year")))


def holidays_in_range(series: DataFrame, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    """Distinct holiday dates equal to the local date of at least one row, per series."""
    d = series.select(key, tc.local_date("ts", tz).alias("holiday_date"))
    return d.where(is_public_holiday(F.col("holiday_date"))).distinct()

