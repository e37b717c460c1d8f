"""On-demand forecast: quality check and baselines beside a stored, refitted or forest
forecast for every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import baselines as B
from voltline.operators import series as S
from voltline.operators.quality import data_quality_from_hourly
from voltline.plans import DEFAULT_AS_OF
from voltline.plans.forest_jobs import forest_refit_forecast
from voltline.plans.model_jobs import refit, sarima_forecast
from voltline.operators.folds import filled_grid
from voltline.session import configure_session, cut_lineage
from voltline.sources.tables import read_readings

KEY = "series_id"
METHODS = ("stored", "refit", "forest")


def on_demand_forecast(
    spark: SparkSession, data_dir: str, method: str = "refit", H: int = 24, win_days: int = 90, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per series and step: the requested model's forecast and band, the naive, 24 h and 168 h
    seasonal-naive and drift baselines, and the series' recent data coverage."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    configure_session(spark)
    hourly = S.hourly_stats(read_readings(spark, data_dir))
    series = cut_lineage(filled_grid(S.hourly_series_from_hourly(hourly)))
    quality = data_quality_from_hourly(hourly, as_of).select(KEY, "coverage_last_pct", "lag_hours")
    window = S.training_window(series, win_days)
    base = (
        B.naive_forecast(window, H).withColumnRenamed("yhat", "yhat_naive")
        .join(B.seasonal_naive(series, H, 24).select(KEY, "step", F.col("yhat").alias("yhat_snaive_24h")), [KEY, "step"], "left")
        .join(B.seasonal_naive(series, H, 168).select(KEY, "step", F.col("yhat").alias("yhat_snaive_168h")), [KEY, "step"], "left")
        .join(B.drift_forecast(window, H).select(KEY, "step", F.col("yhat").alias("yhat_drift")), [KEY, "step"], "left")
    )
    if method == "stored":
        model = sarima_forecast(spark, data_dir, H)
    elif method == "refit":
        fc, _ = refit(series, win_days, H)
        model = fc.select(KEY, F.col("h").cast("int").alias("step"), "yhat", "lo", "hi")
    else:
        model = forest_refit_forecast(spark, data_dir, win_days, H)
    model = model.select(KEY, F.col("step").cast("int").alias("step"), "yhat", "lo", "hi")
    return (
        base.join(model, [KEY, "step"], "left")
        .join(quality, KEY, "left")
        .select(
            KEY, "step", "ts", F.lit(method).alias("method"), "yhat", "lo", "hi",
            "yhat_naive", "yhat_snaive_24h", "yhat_snaive_168h", "yhat_drift", "coverage_last_pct", "lag_hours",
        )
    )
