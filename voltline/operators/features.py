"""Lag, rolling and calendar features for the supervised design matrix.

All windows run over the dense hourly grid partitioned by ``series_id``, so a row offset is an
hour offset and a series' rows are bounded by its time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.calendar import CYCLIC_COLUMNS, cyclic_columns
from voltline.operators.series import KEY, forward_fill

LAGS = (24, 48, 168)
ROLLING = (24, 168)
FEATURES = CYCLIC_COLUMNS + [f"lag_{n}h" for n in LAGS] + [f"rolling_mean_{n}h" for n in ROLLING]


def lag_features(filled: DataFrame, lags=LAGS, key: str = KEY) -> DataFrame:
    """``lag_Nh`` = ``y_filled`` N hours earlier (null before the series' first row)."""
    w = Window.partitionBy(key).orderBy("ts")
    out = filled
    for n in lags:
        out = out.withColumn(f"lag_{n}h", F.lag("y_filled", int(n)).over(w))
    return out


def rolling_features(filled: DataFrame, windows=ROLLING, key: str = KEY) -> DataFrame:
    """``rolling_mean_Nh`` = mean of the N rows strictly before ``ts``; null unless all N exist
    and are non-null.  The current hour never contributes."""
    out = filled
    for n in windows:
        w = Window.partitionBy(key).orderBy("ts").rowsBetween(-int(n), -1)
        out = out.withColumn(
            f"rolling_mean_{n}h",
            F.when(F.count("y_filled").over(w) == int(n), F.avg("y_filled").over(w)),
        )
    return out


def supervised_frame(series: DataFrame, lags=LAGS, windows=ROLLING, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    """Calendar, lag and rolling features plus ``target`` (the filled value) per grid row; rows
    with any null feature or target are dropped, so a series' first ``max(lags)`` rows never
    appear."""
    filled = forward_fill(series, key)
    feats = rolling_features(lag_features(filled, lags, key), windows, key)
    history = [f"lag_{n}h" for n in lags] + [f"rolling_mean_{n}h" for n in windows]
    # calendar columns are never null for an existing hour, so only the history features and
    # the target decide which rows are complete; filtering first keeps the projection small
    complete = feats.na.drop(subset=history + ["y_filled"])
    return complete.select(
        key,
        "ts",
        *cyclic_columns(F.col("ts"), tz),
        *history,
        F.col("y_filled").alias("target"),
    )


def feature_row(series: DataFrame, H: int = 24, lags=LAGS, windows=ROLLING, tz: str = tc.DEFAULT_TZ, key: str = KEY) -> DataFrame:
    """Feature rows of the next ``H`` target hours after each series' last hour, from the
    forward-filled history strictly before the target (no forecasts appended): lags by exact
    lookup, rolling means over the last N history rows (null when fewer than N exist)."""
    filled = forward_fill(series, key)
    span = max(max(lags), max(windows))
    whole = Window.partitionBy(key)
    newest = Window.partitionBy(key).orderBy(F.col("ts").desc())
    tail = (
        filled.withColumn("_T", F.max("ts").over(whole))
        .withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") <= span)
    )
    # rolling means of the last N rows (shared by all targets)
    roll = tail.groupBy(key).agg(
        F.max("_T").alias("_T"),
        *[
            F.when(F.count_if(F.col("_rn") <= int(n)) >= int(n), F.avg(F.when(F.col("_rn") <= int(n), F.col("y_filled")))).alias(
                f"rolling_mean_{n}h"
            )
            for n in windows
        ],
    )
    targets = roll.select(
        key, "_T", F.explode(F.sequence(F.lit(1), F.lit(int(H)))).alias("_h"), *[f"rolling_mean_{n}h" for n in windows]
    ).withColumn("ts", tc.plus_hours("_T", F.col("_h")))
    out = targets
    for n in lags:
        src = tail.select(
            F.col(key).alias("_k"), F.col("ts").alias("_lts"), F.col("y_filled").alias(f"lag_{n}h")
        )
        out = (
            out.join(
                src,
                (F.col(key) == F.col("_k")) & (F.col("_lts") == tc.plus_hours(F.col("ts"), -int(n))),
                "left",
            )
            .drop("_k", "_lts")
        )
    return out.select(
        key,
        "ts",
        *cyclic_columns(F.col("ts"), tz),
        *[f"lag_{n}h" for n in lags],
        *[f"rolling_mean_{n}h" for n in windows],
    )
