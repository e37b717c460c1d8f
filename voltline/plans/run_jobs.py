"""Jobs over stored forecast runs, the metrics log and the model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import monitoring as mon
from voltline.operators.scoring import score
from voltline.operators.scoring import summarize_scores as _summarize
from voltline.plans import DEFAULT_AS_OF
from voltline.plans.series_jobs import load_hourly_series
from voltline.session import configure_session
from voltline.sources import metrics_log as ml
from voltline.sources import models as md
from voltline.sources import runs as rs
from voltline.sources.tables import read_table

KEY = "series_id"


def _issued(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "issued_forecasts")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "run_metrics")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.read_forecasts(_issued(spark, data_dir))


def align(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Every forecast row with the actual hourly value at its instant (null when absent)."""
    actual = series.select(KEY, "ts", "y")
    return forecasts.join(actual, [KEY, "ts"], "left").select(
        KEY, "file_name", "ts", "yhat", "yhat_snaive", "lo", "hi", "y"
    )


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return align(read_forecasts(spark, data_dir), load_hourly_series(spark, data_dir))


def score_runs(aligned: DataFrame, nominal: float = 0.95, min_coverage: float = 0.8) -> DataFrame:
    sc = score(aligned, [KEY, "file_name"], base="yhat_snaive", lo="lo", hi="hi", nominal=nominal, min_coverage=min_coverage)
    return sc.drop("MASE")


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_runs(align_forecast(spark, data_dir))


RUN_SUMMARY_METRICS = [
    "points_compared",
    "expected_points",
    "coverage_pct",
    "MAE",
    "sMAPE",
    "MAE_base",
    "gain",
    "PI_coverage_pct",
    "PI_mean_width",
    "PI_calibration_error_pct",
]


def summarize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = score_forecast(spark, data_dir)
    out = _summarize(sc, [KEY], RUN_SUMMARY_METRICS)
    return out.select(KEY, *[F.col(c).cast("double").alias(c) for c in RUN_SUMMARY_METRICS], "folds")


def extract_run_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.extract_run_meta(_issued(spark, data_dir))


def parse_issue_id(spark: SparkSession, data_dir: str) -> DataFrame:
    names = _issued(spark, data_dir).select("file_name").unionByName(
        _log(spark, data_dir).select(F.col("forecast_file").alias("file_name"))
    )
    return rs.parse_issue_id(names)


def pick_unscored_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rs.pick_unscored_run(_issued(spark, data_dir), _log(spark, data_dir), as_of)


def run_catalog(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    return rs.run_catalog(_issued(spark, data_dir), top)


def retain_runs(spark: SparkSession, data_dir: str, days_to_keep: int = 2) -> DataFrame:
    return rs.retain_runs(rs.stored_runs(_issued(spark, data_dir)), days_to_keep)


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.read_metrics(_log(spark, data_dir))


def ops_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.ops_kpis(read_metrics(spark, data_dir))


def metric_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.metric_moving_avg(read_metrics(spark, data_dir))


def gain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.gain_status(read_metrics(spark, data_dir))


def ops_monitoring(spark: SparkSession, data_dir: str, recent: int = 14) -> DataFrame:
    """Monitoring view per series: KPIs and status beside the newest ``recent`` log rows with
    their moving averages (one row per recent log row)."""
    typed = read_metrics(spark, data_dir)
    kpis = mon.ops_kpis(typed)
    status = mon.gain_status(typed)
    ma = mon.metric_moving_avg(typed).select(KEY, "pos", "smape_ma7", "gain_ma7")
    recent_rows = mon.latest_log_rows(typed, recent).join(ma, [KEY, "pos"], "left")
    return recent_rows.join(kpis, KEY, "left").join(status, KEY, "left")


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "model_specs")


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.resolve_models(_specs(spark, data_dir))


def spec_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.spec_fingerprint(_specs(spark, data_dir))


def validation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return md.validation_store(read_table(spark, data_dir, "validation_records"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.quality_gate(validation_store(spark, data_dir))


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    models = md.resolve_models(_specs(spark, data_dir), keep_raw_features=True)
    return md.model_card(models, validation_store(spark, data_dir))


# Reference SQL (DuckDB) for the run, log and model jobs, over views named after the tables.
def _num(c: str) -> str:
    v = f"TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END AS {c}"


TYPED_LOG_SQL = f"""
SELECT series_id,
       try_strptime(scored_at, '%Y-%m-%d %H:%M') AS scored_at,
       forecast_file,
       try_strptime(forecast_issue, '%Y-%m-%d %H%M') AS forecast_issue,
       CAST(points_compared AS BIGINT) AS points_compared,
       {_num('MAE')}, {_num('sMAPE')}, {_num('MAE_base')}, {_num('Gain')}, {_num('coverage_pct')},
       {_num('PI_coverage_pct')}, {_num('PI_mean_width_MW')},
       CAST(PI_calibration_error_pct AS DOUBLE) AS PI_calibration_error_pct,
       model_name, spec_sha256
FROM run_metrics"""

ORDERED_LOG_CTE = f"""
WITH typed AS ({TYPED_LOG_SQL}),
ordered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY series_id
                                      ORDER BY forecast_issue, scored_at, forecast_file) AS INTEGER) AS pos
    FROM typed WHERE forecast_issue IS NOT NULL)
"""

OPS_KPIS_SQL = ORDERED_LOG_CTE + """,
last_pos AS (SELECT series_id, max(pos) AS pos FROM ordered GROUP BY ALL),
latest AS (SELECT o.series_id, o.forecast_file AS latest_file, o.coverage_pct AS latest_coverage_pct
           FROM ordered o JOIN last_pos USING (series_id, pos)),
usable AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos DESC) AS rn
           FROM ordered WHERE MAE IS NOT NULL AND sMAPE IS NOT NULL),
kpis AS (SELECT series_id, avg(MAE) AS mae_7, avg(sMAPE) AS smape_7, avg(Gain) AS gain_7,
                avg(PI_coverage_pct) AS pi_coverage_7, count(*) AS rows_7
         FROM usable WHERE rn <= 7 GROUP BY ALL)
SELECT l.series_id, latest_file, latest_coverage_pct, mae_7, smape_7, gain_7, pi_coverage_7,
       coalesce(rows_7, 0) AS rows_7
FROM latest l LEFT JOIN kpis USING (series_id)"""

MOVING_AVG_SQL = ORDERED_LOG_CTE + """
SELECT series_id, pos, forecast_file, forecast_issue,
       CASE WHEN count(sMAPE) OVER w >= 3 THEN avg(sMAPE) OVER w END AS smape_ma7,
       CASE WHEN count(Gain) OVER w >= 3 THEN avg(Gain) OVER w END AS gain_ma7
FROM ordered
WINDOW w AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

GAIN_STATUS_SQL = ORDERED_LOG_CTE + """,
ma AS (SELECT series_id, pos, Gain,
              CASE WHEN count(Gain) OVER w >= 3 THEN avg(Gain) OVER w END AS gain_ma7
       FROM ordered
       WINDOW w AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
smooth AS (SELECT series_id, gain_ma7 AS s FROM (
             SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos DESC) AS rn
             FROM ma WHERE gain_ma7 IS NOT NULL) WHERE rn = 1),
raw AS (SELECT series_id, Gain AS r FROM (
          SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos DESC) AS rn
          FROM ma WHERE Gain IS NOT NULL) WHERE rn = 1),
used AS (SELECT k.series_id, coalesce(s, r) AS gain_used
         FROM (SELECT DISTINCT series_id FROM ordered) k
         LEFT JOIN smooth USING (series_id) LEFT JOIN raw USING (series_id))
SELECT series_id, gain_used,
       CASE WHEN gain_used IS NULL THEN NULL WHEN gain_used < 5 THEN 'red'
            WHEN gain_used < 10 THEN 'yellow' ELSE 'green' END AS status
FROM used"""

RUNS_CTE = """
WITH runs AS (
    SELECT series_id, file_name, count(*) AS rows,
           try_strptime(regexp_extract(file_name, '^(\\d{4}-\\d{2}-\\d{2}_\\d{4})\\.csv$', 1), '%Y-%m-%d_%H%M') AS issue_local
    FROM issued_forecasts GROUP BY ALL),
good AS (SELECT *, CAST(issue_local AS DATE) AS issue_date FROM runs WHERE issue_local IS NOT NULL)
"""

RUN_CATALOG_SQL = RUNS_CTE + """
SELECT series_id, CAST(rank AS INTEGER) AS rank, file_name, issue_local, rows, run_count FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY issue_local DESC, file_name DESC) AS rank,
           count(*) OVER (PARTITION BY series_id) AS run_count
    FROM good) WHERE rank <= 5"""

RETAIN_RUNS_SQL = RUNS_CTE + """
SELECT series_id, file_name, issue_date,
       dense_rank() OVER (PARTITION BY series_id ORDER BY issue_date DESC) <= 2 AS keep
FROM good"""

PICK_UNSCORED_SQL = RUNS_CTE + """
SELECT series_id, file_name, issue_local FROM (
    SELECT g.*, row_number() OVER (PARTITION BY series_id ORDER BY issue_local DESC, file_name DESC) AS rn
    FROM good g
    WHERE NOT EXISTS (SELECT 1 FROM run_metrics m
                      WHERE m.series_id = g.series_id AND m.forecast_file = g.file_name)
      AND issue_date <= DATE '2026-01-24') WHERE rn = 1"""

RESOLVE_MODELS_SQL = """
SELECT series_id, coalesce(model_name, 'sarima_exog') AS model_name, model_version,
       CAST("order" AS INTEGER[]) AS "order", CAST(seasonal_order AS INTEGER[]) AS seasonal_order,
       CAST(seasonal_order[4] AS INTEGER) AS m, CAST(k_exog AS INTEGER) AS k_exog,
       coalesce(feature_list, CAST([] AS VARCHAR[])) AS feature_list, coalesce(target, 'load_mw') AS target,
       CAST(win_days AS INTEGER) AS win_days, timezone('UTC', last_refit) AS last_refit, phi, sigma2, beta,
       coalesce(len("order") = 3 AND "order" = [1, 0, 0] AND len(seasonal_order) = 4
                AND seasonal_order[1:3] = [0, 1, 0] AND seasonal_order[4] > 0, false) AS supported
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY last_refit DESC, model_version DESC) AS rn
      FROM model_specs) WHERE rn = 1"""

SPEC_FINGERPRINT_SQL = """
SELECT series_id, model_version, timezone('UTC', last_refit) AS last_refit, t AS spec_text,
       left(sha256(t), 12) AS spec_sha256
FROM (SELECT DISTINCT series_id, model_version, last_refit,
             '{"k_exog": ' || k_exog || ', "last_refit": "' || strftime(timezone('UTC', last_refit), '%Y-%m-%d %H:%M:%S')
             || '", "order": [' || array_to_string("order", ', ') || '], "seasonal_order": ['
             || array_to_string(seasonal_order, ', ') || '], "win_days": ' || win_days || '}' AS t
      FROM model_specs)"""

VALIDATION_CTE = """
WITH latest AS (
    SELECT series_id, timezone('UTC', saved_at) AS saved_at, CAST(record AS JSON) AS r
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY saved_at DESC, record DESC) AS rn
          FROM validation_records) WHERE rn = 1)
"""

VALIDATION_STORE_SQL = VALIDATION_CTE + """
SELECT series_id, saved_at,
       r->>'$.meta.validated_at' AS validated_at, r->>'$.meta.order' AS "order",
       r->>'$.meta.seasonal_order' AS seasonal_order,
       CAST(r->>'$.meta.train_window_days' AS INTEGER) AS train_window_days,
       CAST(r->>'$.meta.eval_days' AS INTEGER) AS eval_days, CAST(r->>'$.meta.H' AS INTEGER) AS H,
       CAST(r->>'$.data[0].MAE' AS DOUBLE) AS MAE, CAST(r->>'$.data[0].sMAPE' AS DOUBLE) AS sMAPE,
       CAST(r->>'$.data[0].MAE_base' AS DOUBLE) AS MAE_base, CAST(r->>'$.gain' AS DOUBLE) AS gain
FROM latest"""

QUALITY_GATE_SQL = VALIDATION_CTE + """
SELECT series_id, CAST(r->>'$.gain' AS DOUBLE) AS gain,
       coalesce(CAST(r->>'$.gain' AS DOUBLE) >= 5, false) AS passes
FROM latest"""

# Reference SQL (DuckDB): stored runs scored against the hourly series.
STORED_RUN_SCORES_SQL = """
WITH r AS (
    SELECT series_id, timezone('UTC', ts) AS ts, published_at,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM load_readings),
kept AS (SELECT series_id, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY published_at DESC) AS rn FROM r) WHERE rn = 1),
hourly AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS y FROM kept GROUP BY ALL),
bounds AS (SELECT series_id, min(ts) AS t0, max(ts) AS t1, max(ts) FILTER (WHERE y IS NOT NULL) AS tv
           FROM hourly GROUP BY ALL),
grid AS (SELECT series_id, unnest(generate_series(t0, coalesce(tv, t1), INTERVAL 1 HOUR)) AS ts FROM bounds),
series AS (SELECT g.series_id, g.ts, h.y FROM grid g LEFT JOIN hourly h USING (series_id, ts)),
parsed AS (
    SELECT series_id, file_name, ts AS txt, yhat, yhat_snaive, lo, hi,
           CASE WHEN regexp_matches(trim(ts), '([+-][0-9]{2}:?[0-9]{2}|Z)$')
                THEN timezone('UTC', TRY_CAST(trim(ts) AS TIMESTAMPTZ))
                ELSE TRY_CAST(trim(ts) AS TIMESTAMP) END AS t
    FROM issued_forecasts),
runs AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, file_name, t
                                 ORDER BY txt DESC, yhat DESC, yhat_snaive DESC, lo DESC, hi DESC) AS rn
    FROM parsed WHERE t IS NOT NULL) WHERE rn = 1),
aligned AS (SELECT r.*, s.y FROM runs r LEFT JOIN series s ON s.series_id = r.series_id AND s.ts = r.t),
agg AS (
    SELECT series_id, file_name,
           count(*) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL) AS points_compared,
           count(*) AS expected_points,
           avg(abs(y - yhat)) AS mae,
           200 * avg(CASE WHEN abs(y) + abs(yhat) = 0 THEN 0 ELSE abs(y - yhat) / (abs(y) + abs(yhat)) END) AS smape,
           avg(abs(y - yhat_snaive)) FILTER (WHERE yhat IS NOT NULL) AS mae_base,
           100 * avg(CASE WHEN lo <= y AND y <= hi THEN 1.0 ELSE 0.0 END)
               FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL) AS pi_cov,
           avg(hi - lo) FILTER (WHERE y IS NOT NULL AND yhat IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL) AS pi_w
    FROM aligned GROUP BY ALL),
v AS (SELECT *, points_compared > 0 AND points_compared / greatest(expected_points, 1) >= 0.8 AS valid FROM agg)
SELECT series_id, file_name, points_compared, expected_points,
       100.0 * points_compared / greatest(expected_points, 1) AS coverage_pct, valid,
       CASE WHEN valid THEN mae END AS MAE, CASE WHEN valid THEN smape END AS sMAPE,
       CASE WHEN valid THEN mae_base END AS MAE_base,
       CASE WHEN valid THEN 100 * (mae_base - mae) / (mae_base + 1e-12) END AS gain,
       CASE WHEN valid THEN pi_cov END AS PI_coverage_pct, CASE WHEN valid THEN pi_w END AS PI_mean_width,
       CASE WHEN valid THEN pi_cov - 95 END AS PI_calibration_error_pct
FROM v"""

RUN_SUMMARY_SQL = f"""
WITH scores AS ({STORED_RUN_SCORES_SQL})
SELECT series_id,
       round(avg(points_compared), 3) AS points_compared, round(avg(expected_points), 3) AS expected_points,
       round(avg(coverage_pct), 3) AS coverage_pct, round(avg(MAE), 3) AS MAE, round(avg(sMAPE), 3) AS sMAPE,
       round(avg(MAE_base), 3) AS MAE_base, round(avg(gain), 3) AS gain,
       round(avg(PI_coverage_pct), 3) AS PI_coverage_pct, round(avg(PI_mean_width), 3) AS PI_mean_width,
       round(avg(PI_calibration_error_pct), 3) AS PI_calibration_error_pct, count(*) AS folds
FROM scores WHERE valid GROUP BY ALL"""

ALIGN_SQL = STORED_RUN_SCORES_SQL.split("agg AS (")[0].rstrip().rstrip(",") + """
SELECT series_id, file_name, t AS ts, yhat, yhat_snaive, lo, hi, y FROM aligned"""
