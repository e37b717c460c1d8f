"""Forecast scoring: coverage gate, point errors, baseline gain and interval metrics.

All metrics are conditional aggregates of one ``groupBy``; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAIN_EPS = 1e-12
MASE_EPS = 1e-12

SCORE_METRICS = [
    "MAE",
    "sMAPE",
    "MASE",
    "MAE_base",
    "gain",
    "PI_coverage_pct",
    "PI_mean_width",
    "PI_calibration_error_pct",
]


def mae(y: Column, yhat: Column) -> Column:
    """Mean absolute error over non-null pairs (aggregate)."""
    return F.avg(F.abs(y - yhat))


def smape_terms(y: Column, yhat: Column) -> Column:
    den = F.abs(y) + F.abs(yhat)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(F.abs(y - yhat), den))


def smape(y: Column, yhat: Column) -> Column:
    """200 * mean(|y - yhat| / (|y| + |yhat|)); a zero denominator counts 0 (aggregate)."""
    return 200.0 * F.avg(F.when(y.isNotNull() & yhat.isNotNull(), smape_terms(y, yhat)))


def baseline_gain(mae_model: Column, mae_base: Column) -> Column:
    """Percent improvement over the baseline; null in, null out."""
    return 100.0 * (mae_base - mae_model) / (mae_base + F.lit(GAIN_EPS))


def mase(mae_col: Column, scale: Column) -> Column:
    return F.when(scale.isNotNull() & (scale >= MASE_EPS), F.try_divide(mae_col, scale))


def score(
    aligned: DataFrame,
    group_cols: list[str],
    y: str = "y",
    yhat: str = "yhat",
    base: str | None = None,
    lo: str | None = None,
    hi: str | None = None,
    nominal: float = 0.95,
    min_coverage: float = 0.8,
    mase_scale: str | None = None,
) -> DataFrame:
    """Score forecast rows grouped by ``group_cols``.

    ``expected_points`` counts forecast rows (null forecasts included); ``points_compared``
    counts rows where actual and forecast are present.  A group is valid when it compared at
    least one point and ``compared / max(expected, 1) >= min_coverage``; otherwise every metric
    is null.  ``mase_scale`` names a per-group column holding the in-sample scale.
    """
    Y, P = F.col(y), F.col(yhat)
    both = Y.isNotNull() & P.isNotNull()
    err = F.when(both, F.abs(Y - P))
    aggs = [
        F.count_if(both).alias("points_compared"),
        F.count(F.lit(1)).alias("expected_points"),
        F.avg(err).alias("MAE"),
        (200.0 * F.avg(F.when(both, smape_terms(Y, P)))).alias("sMAPE"),
    ]
    if base:
        B = F.col(base)
        aggs.append(F.avg(F.when(both & B.isNotNull(), F.abs(Y - B))).alias("MAE_base"))
    if lo and hi:
        L, U = F.col(lo), F.col(hi)
        pi = both & L.isNotNull() & U.isNotNull()
        aggs.append((100.0 * F.avg(F.when(pi, ((L <= Y) & (Y <= U)).cast("double")))).alias("PI_coverage_pct"))
        aggs.append(F.avg(F.when(pi, U - L)).alias("PI_mean_width"))
    if mase_scale:
        aggs.append(F.first(mase_scale, ignorenulls=True).alias("_scale"))
    out = aligned.groupBy(*group_cols).agg(*aggs)
    ratio = F.col("points_compared") / F.greatest(F.col("expected_points"), F.lit(1))
    out = out.withColumn("coverage_pct", 100.0 * ratio).withColumn(
        "valid", (F.col("points_compared") > 0) & (ratio >= F.lit(min_coverage))
    )
    out = out.withColumn("MASE", mase(F.col("MAE"), F.col("_scale")) if mase_scale else F.lit(None).cast("double"))
    if not base:
        out = out.withColumn("MAE_base", F.lit(None).cast("double"))
    out = out.withColumn("gain", baseline_gain(F.col("MAE"), F.col("MAE_base")))
    if not (lo and hi):
        out = out.withColumn("PI_coverage_pct", F.lit(None).cast("double")).withColumn(
            "PI_mean_width", F.lit(None).cast("double")
        )
    out = out.withColumn("PI_calibration_error_pct", F.col("PI_coverage_pct") - 100.0 * float(nominal))
    for m in SCORE_METRICS:
        out = out.withColumn(m, F.when(F.col("valid"), F.col(m)))
    return out.select(
        *group_cols,
        "points_compared",
        "expected_points",
        "coverage_pct",
        "valid",
        *SCORE_METRICS,
    )


def summarize_scores(scores: DataFrame, group_cols: list[str], metrics: list[str], digits: int = 3) -> DataFrame:
    """Unweighted mean of each metric over valid rows (nulls skipped), ``folds`` = valid rows,
    rounded to ``digits``.  Groups without a valid row give no row."""
    valid = scores.where(F.col("valid"))
    return valid.groupBy(*group_cols).agg(
        *[F.bround(F.avg(m), digits).alias(m) for m in metrics],
        F.count(F.lit(1)).alias("folds"),
    )
