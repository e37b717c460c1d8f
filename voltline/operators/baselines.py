"""Baseline forecasters: naive, seasonal naive and drift, for many series and cutoffs at once.

Each forecast value is a point lookup into the (fold-locally filled) grid, resolved by one
equi-join on ``(series_id, ts)``; there is no per-series loop and no collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.folds import FoldSpec, filled_grid, fold_steps, fold_table, lookup_values
from voltline.operators.series import KEY

BASELINE_MODELS = ("naive_last_hour", "seasonal_naive_24h", "seasonal_naive_168h", "drift")


def seasonal_source(cutoff: Column, h: Column, m: int, n_rows: Column) -> Column:
    """Source hour of step ``h``: cycles the last ``p = min(m, n)`` values before the cutoff."""
    p = F.least(F.lit(int(m)), n_rows)
    back = p - 1 - F.pmod(h - 1, F.greatest(p, F.lit(1)))
    return tc.plus_hours(cutoff, -back)


def _requests(steps: DataFrame, tag: str, need: Column, key: str, lower: Column | None = None) -> DataFrame:
    return steps.select(
        key,
        "k",
        "h",
        F.lit(tag).alias("tag"),
        need.alias("need_ts"),
        (lower if lower is not None else F.col("lower")).alias("lower"),
    )


def baseline_lookups(
    steps: DataFrame, grid: DataFrame, seasons=(24, 168), with_actual: bool = True, key: str = KEY
) -> DataFrame:
    """Values each baseline needs per fold step: last and first train values, seasonal sources
    and (optionally) the actual at ``ts``."""
    reqs = [
        _requests(steps, "last", F.col("cutoff"), key),
        _requests(steps, "first", F.col("train_start"), key),
    ]
    tags = ["last", "first"]
    for m in seasons:
        reqs.append(_requests(steps, f"sn{m}", seasonal_source(F.col("cutoff"), F.col("h"), m, F.col("train_rows")), key))
        tags.append(f"sn{m}")
    if with_actual:
        reqs.append(_requests(steps, "actual", F.col("ts"), key))
        tags.append("actual")
    req = reqs[0]
    for r in reqs[1:]:
        req = req.unionByName(r)
    return lookup_values(req, grid, tags, key)


def drift_value(last: Column, first: Column, h: Column, n: Column) -> Column:
    return last + h * F.try_divide(last - first, (n - 1).cast("double"))


def baseline_forecasts(series: DataFrame, spec: FoldSpec, key: str = KEY, with_actual: bool = True) -> DataFrame:
    """Long table: key, k, cutoff, h, ts, model, yhat (and y when ``with_actual``)."""
    folds = fold_table(series, spec, key)
    steps = fold_steps(folds, spec.H)
    vals = baseline_lookups(steps, filled_grid(series, key), (24, 168), with_actual, key)
    wide = steps.join(vals, [key, "k", "h"], "left")
    model_values = F.array(
        F.struct(F.lit("naive_last_hour").alias("model"), F.col("last").alias("yhat")),
        F.struct(F.lit("seasonal_naive_24h").alias("model"), F.col("sn24").alias("yhat")),
        F.struct(F.lit("seasonal_naive_168h").alias("model"), F.col("sn168").alias("yhat")),
        F.struct(
            F.lit("drift").alias("model"),
            drift_value(F.col("last"), F.col("first"), F.col("h"), F.col("train_rows")).alias("yhat"),
        ),
    )
    cols = [key, "k", "cutoff", "lower", "h", "ts"] + (["actual"] if with_actual else [])
    out = wide.select(*cols, F.inline(model_values))
    if with_actual:
        out = out.withColumnRenamed("actual", "y")
    return out


def naive_forecast(window: DataFrame, H: int = 24, key: str = KEY) -> DataFrame:
    """Repeat the window's value at its last hour ``T`` for ``T+1h .. T+H``."""
    last = window.groupBy(key).agg(F.max("ts").alias("_T"), F.max_by("y", "ts").alias("yhat"))
    return last.select(key, F.explode(F.sequence(F.lit(1), F.lit(int(H)))).alias("step"), "_T", "yhat").select(
        key, F.col("step").cast("int").alias("step"), tc.plus_hours("_T", F.col("step")).alias("ts"), "yhat"
    )


def drift_forecast(window: DataFrame, H: int = 24, key: str = KEY) -> DataFrame:
    """Extend the line from the window's first to last value."""
    agg = window.groupBy(key).agg(
        F.max("ts").alias("_T"),
        F.max_by("y", "ts").alias("_last"),
        F.min_by("y", "ts").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    steps = agg.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(H)))).alias("step"))
    return steps.select(
        key,
        F.col("step").cast("int").alias("step"),
        tc.plus_hours("_T", F.col("step")).alias("ts"),
        drift_value(F.col("_last"), F.col("_first"), F.col("step"), F.col("_n")).alias("yhat"),
    )


def seasonal_naive(series: DataFrame, H: int = 24, m: int = 168, key: str = KEY) -> DataFrame:
    """Cycle the last season ``p = min(m, n)`` of the (unfilled) series; gaps give null values."""
    agg = series.groupBy(key).agg(F.max("ts").alias("_T"), F.count(F.lit(1)).alias("_n"))
    steps = agg.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(H)))).alias("step"))
    steps = steps.withColumn("_src", seasonal_source(F.col("_T"), F.col("step"), m, F.col("_n")))
    src = series.select(F.col(key).alias("_k"), F.col("ts").alias("_sts"), F.col("y").alias("yhat"))
    j = steps.join(src, (F.col(key) == F.col("_k")) & (F.col("_src") == F.col("_sts")), "left")
    return j.select(
        key, F.col("step").cast("int").alias("step"), tc.plus_hours("_T", F.col("step")).alias("ts"), "yhat"
    )
