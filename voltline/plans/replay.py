"""Jobs over the run store: read it after retention, and replay the daily job over past days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.series import recent_hours
from voltline.plans import DEFAULT_AS_OF
from voltline.plans.daily_jobs import KEEP_ISSUE_DATES, KEY, append_new_scores, issue_date, issued_run, local_minute, log_rows
from voltline.plans.model_jobs import longest_window, supported_params
from voltline.plans.run_jobs import align, score_runs
from voltline.session import configure_session, cut_lineage, scratch_path
from voltline.sources import runs as rs
from voltline.sources.run_store import RUN, landed_runs, put_runs, read_runs
from voltline.sources.series_store import _exists
from voltline.sources.tables import read_readings, read_table


def read_run_store(spark: SparkSession, data_dir: str, days_to_keep: int = KEEP_ISSUE_DATES, store: str | None = None) -> DataFrame:
    """Put the landed runs into a run store and read what retention leaves there, rows unchanged."""
    configure_session(spark)
    return put_runs(landed_runs(read_table(spark, data_dir, "issued_forecasts")), store or scratch_path(spark, "run-store"), days_to_keep)


def due_scores(series: DataFrame, stored: DataFrame, log: DataFrame | None, as_of) -> DataFrame:
    """Scores of each series' newest due run in the store, with the run's metadata."""
    known = stored.select(KEY, F.lit("").alias("forecast_file")).limit(0) if log is None else log.where(F.col("scored_at") != local_minute(as_of))
    pick = rs.pick_unscored_run(stored, known, as_of).select(*RUN)
    rows = stored.join(pick, RUN, "left_semi")
    scores = pick.join(score_runs(align(rows, series)), RUN, "left")
    return scores.join(rs.extract_run_meta(rows), RUN, "left")


def replay_day(readings: DataFrame, specs: DataFrame, as_of: dt.datetime, store: str) -> DataFrame:
    """Run the daily job as it was at ``as_of``: score the due runs, log them, issue and retain runs.

    Only readings and models known by then are seen.  The store and its log change as on that day; doing
    a day again changes nothing.
    """
    spark = readings.sparkSession
    now = tc.ts_literal(as_of)
    specs = specs.where(F.col("last_refit") <= now)
    series = recent_hours(readings.where(F.col("published_at") <= now), 24 * longest_window(supported_params(specs)))
    runs_path, log_path = os.path.join(store, "runs"), os.path.join(store, "run_metrics")
    stored = read_runs(spark, runs_path)
    keys = series.select(KEY).distinct()
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("scored_file", "string"), ("points_compared", "long"), ("valid", "boolean"), ("MAE", "double"), ("gain", "double"))]
    scored = keys.limit(0).select(KEY, *empty)
    if stored is not None:
        log = spark.read.parquet(log_path) if _exists(spark, log_path) else None
        scores = cut_lineage(due_scores(series, stored, log, as_of))
        append_new_scores(spark, log_rows(scores, as_of), log_path)
        points, valid = F.coalesce("points_compared", F.lit(0)).cast("long"), F.coalesce("valid", F.lit(False))
        scored = scores.select(KEY, F.col("file_name").alias("scored_file"), points.alias("points_compared"), valid.alias("valid"), "MAE", "gain")
    run = cut_lineage(issued_run(series, specs, as_of).withColumn("issue_date", F.lit(issue_date(as_of))))
    kept = put_runs(run, runs_path, KEEP_ISSUE_DATES)
    issued = run.groupBy(KEY).agg(F.first("file_name").alias("issued_file"), F.min("ts").alias("issued_first_ts"))
    counts = kept.groupBy(KEY).agg(F.count_distinct("file_name").alias("stored_runs"))
    rows = keys.join(scored, KEY, "left").join(issued, KEY, "left").join(counts, KEY, "left")
    return cut_lineage(
        rows.select(
            now.alias("as_of"), KEY, "scored_file", "points_compared", "valid", "MAE", "gain", "issued_file", "issued_first_ts",
            F.coalesce("stored_runs", F.lit(0)).cast("long").alias("stored_runs"),
        )
    )


def replay_daily_job(spark: SparkSession, data_dir: str, last_day=DEFAULT_AS_OF, days: int = 14, store: str | None = None) -> DataFrame:
    """Run the daily job for each of ``days`` days up to ``last_day`` on one run store and log, which
    start empty unless ``store`` names them, and report what it scored and issued on each day."""
    configure_session(spark)
    readings, specs = read_readings(spark, data_dir), read_table(spark, data_dir, "model_specs")
    store = store or scratch_path(spark, "replay")
    last = tc.python_instant(last_day)
    done = [replay_day(readings, specs, last - dt.timedelta(days=back), store) for back in range(int(days) - 1, -1, -1)]
    out = done[0]
    for rows in done[1:]:
        out = out.unionByName(rows)
    return out
