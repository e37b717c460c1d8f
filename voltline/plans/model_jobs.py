"""Seasonal AR jobs: refit, forecast from stored parameters, backtests and the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators import sarima as sar
from voltline.operators.folds import FoldSpec, fold_table, mase_scales, series_bounds
from voltline.operators.monitoring import band_episodes
from voltline.operators.scoring import GAIN_EPS, score
from voltline.plans import DEFAULT_AS_OF
from voltline.plans.series_jobs import load_prepared_series
from voltline.session import configure_session, cut_lineage, scratch_path
from voltline.sources import models as md
from voltline.sources.series_store import append_new
from voltline.sources.tables import read_table

KEY = "series_id"
SARIMA_SEASON = 168


def latest_folds(series: DataFrame, win_days: DataFrame) -> DataFrame:
    """One fold per series with cutoff at its last hour and a per-series window length
    (``win_days`` rows: key, win_days)."""
    b = series_bounds(series).join(win_days, KEY)
    lower = tc.plus_hours("_T", -24 * F.col("win_days"))
    start = F.greatest(F.col("_first"), tc.plus_hours(lower, 1))
    return b.select(
        KEY,
        F.lit(0).alias("k"),
        F.col("_T").alias("cutoff"),
        lower.alias("lower"),
        start.alias("train_start"),
        (tc.hours_between("_T", start) + 1).cast("long").alias("train_rows"),
        F.lit(0).cast("long").alias("test_rows"),
        "_first",
        "_T",
    )


def refit(
    series: DataFrame, win_days: int = 90, H: int = 24, m: int = SARIMA_SEASON, params: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fit every series on its latest window, or take ``params`` of an earlier call; returns (forecast
    rows, fitted parameters)."""
    spec = FoldSpec(H=H, win_days=win_days, latest=True)
    folds = fold_table(series, spec)
    if params is None:
        fit = sar.fit_moments(sar.sarima_moments(series, spec, m), m).where(F.col("fit_ok"))
        params = fit.withColumn("m", F.lit(int(m)))
    fc = sar.forecast_from_params(series, spec, params, folds, m=m)
    return fc, params


def snapshot_rows(params: DataFrame, as_of, win_days: int = 90) -> DataFrame:
    """Fitted parameters as rows of the model table."""
    fits = params.select(KEY, "phi", "sigma2", F.array("b_weekend", "b_hol").alias("beta"))
    return md.model_rows(fits, tc.ts_literal(tc.python_instant(as_of)), win_days=win_days)


def sarima_refit(
    spark: SparkSession, data_dir: str, win_days: int = 90, H: int = 24, model_path: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Refit every series and forecast; with ``model_path`` the parameters of the same fit are appended
    to the model table there, once for each ``as_of``."""
    series = load_prepared_series(spark, data_dir, win_days)
    fc, params = refit(series, win_days, H)
    if model_path:
        params = cut_lineage(params)
        fc, _ = refit(series, win_days, H, params=params)
        md.append_models(snapshot_rows(params, as_of, win_days), model_path)
    return fc.select(KEY, F.col("h").cast("int").alias("step"), "ts", "yhat", "lo", "hi", "phi", "sigma2")


def save_models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Model-table rows of a fresh refit; appended to ``model_path`` when given."""
    series = load_prepared_series(spark, data_dir, 90)
    _, params = refit(series)
    rows = snapshot_rows(params, as_of)
    if model_path:
        rows = cut_lineage(rows)
        md.append_models(rows, model_path)
    return rows


def _stored_params(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return supported_params(read_table(spark, data_dir, "model_specs"))


def supported_params(specs: DataFrame) -> DataFrame:
    """Parameters of each series' current snapshot, if its order is supported."""
    models = md.resolve_models(specs)
    return models.where(F.col("supported")).select(
        KEY,
        "phi",
        "sigma2",
        F.col("beta")[0].alias("b_weekend"),
        F.col("beta")[1].alias("b_hol"),
        "m",
        "win_days",
        "last_refit",
    )


def longest_window(params: DataFrame) -> int:
    """Days of history that forecasts from stored parameters need at most."""
    return params.agg(F.max("win_days")).first()[0] or 0


def stored_forecast(spark: SparkSession, data_dir: str, H: int) -> DataFrame:
    """Forecasts from stored parameters on each series' stored window length, with their parts."""
    params = _stored_params(spark, data_dir)
    series = load_prepared_series(spark, data_dir, longest_window(params))
    folds = latest_folds(series, params.select(KEY, "win_days"))
    spec = FoldSpec(H=H, latest=True)
    fc = sar.forecast_from_params(series, spec, params.withColumn("k", F.lit(0)), folds)
    return fc.withColumn("step", F.col("h").cast("int"))


def sarima_forecast(spark: SparkSession, data_dir: str, H: int = 24) -> DataFrame:
    """24-hour forecasts from stored parameters."""
    return stored_forecast(spark, data_dir, H).select(KEY, "step", "ts", "yhat", "lo", "hi")


def two_week_forecast(spark: SparkSession, data_dir: str, H: int = 336) -> DataFrame:
    """Forecasts over several seasons for planning; each season's forecast is the base of the next."""
    return stored_forecast(spark, data_dir, H).select(KEY, "step", "ts", "yhat", "lo", "hi")


def explain_forecast(spark: SparkSession, data_dir: str, H: int = 24) -> DataFrame:
    """How much of each forecast hour comes from the last season, weekend, holiday and the latest deviation."""
    return stored_forecast(spark, data_dir, H).select(KEY, "step", "ts", "yhat", *sar.PARTS)


def _summary(scores: DataFrame, metrics: list[str]) -> DataFrame:
    v = F.col("valid")
    return scores.groupBy(KEY).agg(
        *[F.bround(F.avg(F.when(v, F.col(m))), 3).alias(m) for m in metrics],
        F.count_if(v).alias("folds"),
    )


def sarima_backtest(series: DataFrame, spec: FoldSpec, m: int = SARIMA_SEASON) -> tuple[DataFrame, DataFrame]:
    """Per-fold scores and fit status of the refitted model against the 168-hour seasonal naive."""
    folds = fold_table(series, spec)
    fit = sar.fit_moments(sar.sarima_moments(series, spec, m), m)
    params = fit.where(F.col("fit_ok")).withColumn("m", F.lit(int(m)))
    fc = sar.forecast_from_params(series, spec, params, folds, extra_tags=("actual", "sn168"), how="left", m=m)
    fc = fc.join(mase_scales(series, spec, 168), [KEY, "k"], "left")
    scores = score(fc, [KEY, "k"], y="actual", base="sn168", lo="lo", hi="hi", nominal=0.95, min_coverage=0.8, mase_scale="scale")
    status = folds.join(fit, [KEY, "k"], "left").select(
        KEY,
        "k",
        "cutoff",
        "test_rows",
        F.when(F.col("fit_ok").isNull(), F.lit("no usable training hours"))
        .when(~F.col("fit_ok"), F.concat(F.lit("fit impossible: "), F.col("n").cast("string"), F.lit(" usable hours")))
        .alias("error"),
    )
    return scores, status


def backtest_sarima_summary(series: DataFrame, spec: FoldSpec) -> DataFrame:
    return summarize_folds(sarima_backtest(series, spec)[0])


def summarize_folds(scores: DataFrame) -> DataFrame:
    """Mean errors of each series' valid folds and the gain of these means over the baseline."""
    s = _summary(scores.withColumnRenamed("gain", "gain_mean"), ["MAE", "sMAPE", "MASE", "MAE_base", "gain_mean", "PI_coverage_pct", "PI_mean_width"])
    pooled = 100.0 * (F.col("MAE_base") - F.col("MAE")) / (F.col("MAE_base") + F.lit(GAIN_EPS))
    return s.where(F.col("folds") > 0).select(
        KEY, "MAE", "sMAPE", "MASE", "MAE_base", "gain_mean", pooled.alias("gain_pooled"), "PI_coverage_pct", "PI_mean_width", "folds"
    )


def backtest_sarima(
    spark: SparkSession,
    data_dir: str,
    win_days: int = 90,
    eval_days: int = 30,
    validation_path: str | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Walk-forward backtest of the refitted model; with ``validation_path`` the summary is also
    appended there as validation records."""
    spec = FoldSpec(24, win_days, eval_days, 24, min_train_points=336)
    out = backtest_sarima_summary(load_prepared_series(spark, data_dir, win_days + eval_days), spec)
    if validation_path:
        validation_rows(out, as_of, win_days, eval_days).write.mode("append").parquet(validation_path)
    return out


def validation_rows(summary: DataFrame, as_of, win_days: int, eval_days: int) -> DataFrame:
    """A backtest summary as validation records, with its pooled gain."""
    settings = {"train_window_days": win_days, "eval_days": eval_days, "H": 24}
    return md.validation_records(summary.withColumnRenamed("gain_pooled", "gain"), tc.ts_literal(tc.python_instant(as_of)), settings)


def _failed(status: DataFrame) -> DataFrame:
    return status.where(F.col("error").isNotNull()).select(KEY, "cutoff", F.col("test_rows").alias("expected_points"), "error")


def sarima_failed_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = FoldSpec(24, 90, 30, 24, min_train_points=336)
    return _failed(sarima_backtest(load_prepared_series(spark, data_dir, 120), spec)[1])


def refit_models(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of=DEFAULT_AS_OF,
    win_days: int = 90,
    eval_days: int = 30,
    min_gain: float = 5.0,
) -> DataFrame:
    """Refit every series, validate the refitted model by backtest, and say which may be published.

    The tables ``models``, ``validations`` and ``failed_folds`` in the folder ``store`` (by default a new
    one below the checkpoint folder) receive the snapshots of this very fit, the backtest summaries and the
    causes of folds that could not be fitted.  Earlier rows stay; a rerun for the same ``as_of`` adds none."""
    series = load_prepared_series(spark, data_dir, win_days + eval_days)
    params = cut_lineage(refit(series, win_days)[1])
    scores, status = sarima_backtest(series, FoldSpec(24, win_days, eval_days, 24, min_train_points=336))
    summary = cut_lineage(summarize_folds(scores))
    store = store or scratch_path(spark, "refit")
    at = tc.ts_literal(tc.python_instant(as_of))
    append_new(snapshot_rows(params, as_of, win_days), f"{store}/models", [KEY, "last_refit"])
    append_new(validation_rows(summary, as_of, win_days, eval_days), f"{store}/validations", [KEY, "saved_at"])
    append_new(_failed(status).withColumn("saved_at", at), f"{store}/failed_folds", [KEY, "cutoff", "saved_at"])
    figures = summary.select(KEY, "MAE", "MAE_base", "folds", F.col("gain_pooled").alias("gain"))
    return params.select(KEY, at.alias("last_refit"), "phi", "sigma2").join(figures, KEY, "left").select(
        KEY, "last_refit", "phi", "sigma2", "MAE", "MAE_base", F.coalesce("folds", F.lit(0)).cast("long").alias("folds"), "gain",
        F.coalesce(F.col("gain") >= min_gain, F.lit(False)).alias("publish"),
    )


def frozen_forecasts(series: DataFrame, params: DataFrame, eval_days: int = 14, win_days: int = 60) -> DataFrame:
    """Forecasts of stored parameters, unchanged, for the test hours of recent folds."""
    spec = FoldSpec(24, win_days, eval_days, 24)
    folds = fold_table(series, spec).join(params.select(KEY, "m"), KEY).where(F.col("train_rows") >= 2 * F.col("m")).drop("m")
    fold_params = folds.select(KEY, "k").join(params.drop("win_days", "last_refit"), KEY)
    return sar.forecast_from_params(series, spec, fold_params, folds, extra_tags=("actual", "sn168"))


def backtest_frozen(spark: SparkSession, data_dir: str, eval_days: int = 14, win_days: int = 60) -> DataFrame:
    """Backtest of stored parameters, unchanged, on recent folds (window ``win_days``)."""
    series = load_prepared_series(spark, data_dir, win_days + eval_days)
    params = _stored_params(spark, data_dir)
    fc = frozen_forecasts(series, params, eval_days, win_days)
    scores = score(fc, [KEY, "k"], y="actual", base="sn168", lo="lo", hi="hi", nominal=0.95, min_coverage=0.8)
    s = _summary(scores, ["MAE", "sMAPE", "MAE_base"])
    gain = 100.0 * (F.col("MAE_base") - F.col("MAE")) / (F.col("MAE_base") + F.lit(GAIN_EPS))
    out = params.select(KEY, "last_refit").join(s, KEY, "left")
    return out.select(
        KEY, "MAE", "sMAPE", gain.alias("gain"), F.coalesce("folds", F.lit(0)).cast("long").alias("folds"), "last_refit"
    )


def load_anomalies(spark: SparkSession, data_dir: str, eval_days: int = 14, win_days: int = 60) -> DataFrame:
    """Episodes of the last ``eval_days`` in which the load left the band forecast a day ahead."""
    series = load_prepared_series(spark, data_dir, win_days + eval_days)
    fc = frozen_forecasts(series, _stored_params(spark, data_dir), eval_days, win_days)
    return band_episodes(fc.select(KEY, "ts", F.col("actual").alias("y"), "lo", "hi"))
