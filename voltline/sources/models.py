"""Model snapshots (the model table) and stored validation summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.sources.series_store import append_new

KEY = "series_id"
DEFAULT_MODEL_NAME = "sarima_exog"
DEFAULT_MODEL_VERSION = "sarima_exog_v1"
DEFAULT_TARGET = "load_mw"
EXOG_FEATURES = ["is_weekend", "is_hol"]


def resolve_models(specs: DataFrame, keep_raw_features: bool = False) -> DataFrame:
    """Current snapshot per series (greatest ``last_refit``, then ``model_version``) with
    defaults filled, the season length ``m`` and whether the order is supported."""
    w = Window.partitionBy(KEY).orderBy(F.col("last_refit").desc(), F.col("model_version").desc())
    cur = specs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    m = F.col("seasonal_order")[3]
    supported = (
        (F.size("order") == 3)
        & (F.col("order") == F.array(F.lit(1), F.lit(0), F.lit(0)))
        & (F.size("seasonal_order") == 4)
        & (F.slice("seasonal_order", 1, 3) == F.array(F.lit(0), F.lit(1), F.lit(0)))
        & (m > 0)
    )
    raw = [F.col("feature_list").isNull().alias("_features_missing")] if keep_raw_features else []
    return cur.select(
        KEY,
        F.coalesce("model_name", F.lit(DEFAULT_MODEL_NAME)).alias("model_name"),
        "model_version",
        F.col("order").cast("array<int>").alias("order"),
        F.col("seasonal_order").cast("array<int>").alias("seasonal_order"),
        m.cast("int").alias("m"),
        F.col("k_exog").cast("int").alias("k_exog"),
        F.coalesce("feature_list", F.array().cast("array<string>")).alias("feature_list"),
        F.coalesce("target", F.lit(DEFAULT_TARGET)).alias("target"),
        F.col("win_days").cast("int").alias("win_days"),
        "last_refit",
        "phi",
        "sigma2",
        F.col("beta").cast("array<double>").alias("beta"),
        F.coalesce(supported, F.lit(False)).alias("supported"),
        *raw,
    )


def json_int_list(arr: Column) -> Column:
    """``[1, 0, 0]`` text of an int array (Python JSON spacing)."""
    return F.concat(F.lit("["), F.array_join(arr.cast("array<string>"), ", "), F.lit("]"))


def json_str_list(arr: Column) -> Column:
    quoted = F.transform(arr, lambda x: F.concat(F.lit('"'), x, F.lit('"')))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def spec_text(k_exog: Column, last_refit: Column, order: Column, seasonal_order: Column, win_days: Column) -> Column:
    """Canonical spec text: JSON keys sorted, ``', '`` and ``': '`` separators."""
    return F.concat(
        F.lit('{"k_exog": '),
        k_exog.cast("string"),
        F.lit(', "last_refit": "'),
        F.date_format(last_refit, "yyyy-MM-dd HH:mm:ss"),
        F.lit('", "order": '),
        json_int_list(order),
        F.lit(', "seasonal_order": '),
        json_int_list(seasonal_order),
        F.lit(', "win_days": '),
        win_days.cast("string"),
        F.lit("}"),
    )


def fingerprint(text: Column) -> Column:
    """First 12 hex digits of SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(text, 256), 1, 12)


def spec_fingerprint(specs: DataFrame) -> DataFrame:
    snaps = specs.select(KEY, "model_version", "last_refit", "k_exog", "order", "seasonal_order", "win_days").distinct()
    text = spec_text(F.col("k_exog"), F.col("last_refit"), F.col("order"), F.col("seasonal_order"), F.col("win_days"))
    return snaps.select(KEY, "model_version", "last_refit", text.alias("spec_text"), fingerprint(text).alias("spec_sha256"))


def model_rows(fits: DataFrame, as_of: Column, m: int = 168, win_days: int = 90) -> DataFrame:
    """Model-table rows of freshly fitted seasonal AR regressions (key, phi, sigma2, beta)."""
    return fits.select(
        KEY,
        F.lit(DEFAULT_MODEL_NAME).alias("model_name"),
        F.lit(DEFAULT_MODEL_VERSION).alias("model_version"),
        F.array(F.lit(1), F.lit(0), F.lit(0)).alias("order"),
        F.array(F.lit(0), F.lit(1), F.lit(0), F.lit(int(m))).alias("seasonal_order"),
        F.lit(len(EXOG_FEATURES)).cast("int").alias("k_exog"),
        F.array(*[F.lit(f) for f in EXOG_FEATURES]).alias("feature_list"),
        F.lit(DEFAULT_TARGET).alias("target"),
        F.lit(int(win_days)).cast("int").alias("win_days"),
        as_of.alias("last_refit"),
        "phi",
        "sigma2",
        F.col("beta").cast("array<double>").alias("beta"),
    )


def append_models(rows: DataFrame, path: str) -> None:
    """Append snapshots to the model table; earlier ones stay.  A series' snapshot of a time that the
    table has already is not added again, so a rerun changes nothing."""
    append_new(rows, path, [KEY, "last_refit"])


VALIDATION_SCHEMA = (
    "meta struct<validated_at:string, order:string, seasonal_order:string, train_window_days:int, "
    "eval_days:int, H:int>, data array<struct<MAE:double, sMAPE:double, MAE_base:double>>, gain double"
)


def validation_store(records: DataFrame) -> DataFrame:
    """Latest validation record per series, parsed into typed settings, errors and gain
    (a missing gain stays null)."""
    w = Window.partitionBy(KEY).orderBy(F.col("saved_at").desc(), F.col("record").desc())
    latest = records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    p = F.from_json("record", VALIDATION_SCHEMA)
    return latest.select(KEY, "saved_at", p.alias("_r")).select(
        KEY,
        "saved_at",
        F.col("_r.meta.validated_at").alias("validated_at"),
        F.col("_r.meta.order").alias("order"),
        F.col("_r.meta.seasonal_order").alias("seasonal_order"),
        F.col("_r.meta.train_window_days").alias("train_window_days"),
        F.col("_r.meta.eval_days").alias("eval_days"),
        F.col("_r.meta.H").alias("H"),
        F.col("_r.data")[0]["MAE"].alias("MAE"),
        F.col("_r.data")[0]["sMAPE"].alias("sMAPE"),
        F.col("_r.data")[0]["MAE_base"].alias("MAE_base"),
        F.col("_r.gain").alias("gain"),
    )


def validation_records(summary: DataFrame, saved_at: Column, settings: dict) -> DataFrame:
    """Records (key, saved_at, record JSON text) from a backtest summary with 3-decimal figures."""
    meta = F.struct(
        F.date_format(saved_at, "yyyy-MM-dd HH:mm").alias("validated_at"),
        F.lit(settings.get("order", "(1,0,0)")).alias("order"),
        F.lit(settings.get("seasonal_order", "(0,1,0,168)")).alias("seasonal_order"),
        F.lit(int(settings.get("train_window_days", 90))).alias("train_window_days"),
        F.lit(int(settings.get("eval_days", 30))).alias("eval_days"),
        F.lit(int(settings.get("H", 24))).alias("H"),
    )
    data = F.array(
        F.struct(
            F.bround("MAE", 3).alias("MAE"), F.bround("sMAPE", 3).alias("sMAPE"), F.bround("MAE_base", 3).alias("MAE_base")
        )
    )
    rec = F.to_json(F.struct(meta.alias("meta"), data.alias("data"), F.col("gain").alias("gain")))
    return summary.select(KEY, saved_at.alias("saved_at"), rec.alias("record"))


def quality_gate(validation: DataFrame, min_gain: float = 5.0) -> DataFrame:
    """A series' model may be published when its latest validated gain is at least ``min_gain``."""
    return validation.select(KEY, "gain", F.coalesce(F.col("gain") >= min_gain, F.lit(False)).alias("passes"))


def model_card(models: DataFrame, validation: DataFrame) -> DataFrame:
    """Current specification with defaults beside the latest validation settings and figures.

    ``models`` comes from ``resolve_models(specs, keep_raw_features=True)``; a snapshot without
    a stored feature list shows the two calendar regressors."""
    v = validation.select(KEY, "validated_at", "eval_days", "H", "MAE", "sMAPE", "MAE_base", "gain")
    card_features = F.when(F.col("_features_missing"), F.array(*[F.lit(f) for f in EXOG_FEATURES])).otherwise(
        F.col("feature_list")
    )
    return models.join(v, KEY, "left").select(
        KEY,
        "model_name",
        "model_version",
        "order",
        "seasonal_order",
        "k_exog",
        card_features.alias("feature_list"),
        "target",
        "win_days",
        "last_refit",
        "validated_at",
        "eval_days",
        "H",
        "MAE",
        "sMAPE",
        "MAE_base",
        "gain",
    )
