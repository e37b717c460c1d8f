"""History profiles: trend means and mean load per hour of week, weekday and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.operators.calendar import calendar_columns
from voltline.operators.series import KEY


def trend_means(series: DataFrame, windows=(24, 168), key: str = KEY) -> DataFrame:
    """Trailing means over the current row and the ``n - 1`` rows before it (non-null values;
    one is enough)."""
    out = series
    for n in windows:
        w = Window.partitionBy(key).orderBy("ts").rowsBetween(-(int(n) - 1), 0)
        out = out.withColumn(f"mean_{n}", F.avg("y").over(w))
    return out


SLOTS = {"h_w": 168, "dow": 7, "month": 12}


def profile_cells(periods: DataFrame, key: str = KEY) -> DataFrame:
    """Sums and counts of ``y`` per series, hour of the week and month, from which all profiles follow."""
    current, prior = (F.when(F.col("period") == p, F.col("y")) for p in ("current", "prior"))
    return calendar_columns(periods).groupBy(key, "h_w", "dow", "month").agg(
        F.sum(current).alias("_sum"), F.count(current).alias("_count"),
        F.sum(prior).alias("_sum_prev"), F.count(prior).alias("_count_prev"),
        F.count_if(F.col("period") == "current").alias("_n_current"),
    )


def profile(periods: DataFrame, slot: str, key: str = KEY) -> DataFrame:
    """Mean of non-null ``y`` per series and slot for the ``current`` and ``prior`` periods.

    Every slot appears for each series with a current row (empty slots are null); the slot
    spine is generated per series, not joined from a global table."""
    return profile_of_cells(profile_cells(periods, key), slot, key)


def profile_of_cells(cells: DataFrame, slot: str, key: str = KEY) -> DataFrame:
    """:func:`profile` from the rows of :func:`profile_cells`."""
    agg = cells.groupBy(key, slot).agg(
        F.try_divide(F.sum("_sum"), F.sum("_count")).alias("y_mean"),
        F.try_divide(F.sum("_sum_prev"), F.sum("_count_prev")).alias("y_mean_prev"),
        F.sum("_n_current").alias("_n_current"),
    )
    n = SLOTS[slot]
    first = 1 if slot == "month" else 0
    # the spine comes from the aggregate itself: series with at least one current row
    spine = (
        agg.groupBy(key)
        .agg(F.sum("_n_current").alias("_n"))
        .where(F.col("_n") > 0)
        .select(key, F.explode(F.sequence(F.lit(first), F.lit(first + n - 1))).alias(slot))
    )
    return spine.join(agg, [key, slot], "left").select(key, F.col(slot).cast("int").alias(slot), "y_mean", "y_mean_prev")
