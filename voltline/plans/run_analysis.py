"""How issued forecasts turned out: where they err, how far their bands hold, and when scores settle."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.functions.holidays import is_public_holiday
from voltline.operators.scoring import baseline_gain, score
from voltline.plans import DEFAULT_AS_OF
from voltline.plans.series_jobs import HOLIDAYS_CTE, load_hourly_series
from voltline.session import configure_session, cut_lineage
from voltline.sources import runs as rs
from voltline.sources.tables import read_readings, read_table

KEY = "series_id"
RUN = [KEY, "file_name"]
HOUR_MICROS = 3_600_000_000


def agreed_forecasts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Rows of runs with an issue time, without instants for which a run's rows differ in ``columns``."""
    configure_session(spark)
    issued = read_table(spark, data_dir, "issued_forecasts")
    return rs.read_forecasts(issued, agree_on=columns).where("issue_ts is not null")


def errors_by_bucket(rows: DataFrame) -> DataFrame:
    """Errors of forecast rows (yhat, yhat_snaive, y, ts, first_ts) per series in four dimensions:
    ``lead`` hour of the run, and local ``hour``, ``weekday`` (Monday 0) and ``holiday`` (0 or 1)."""
    wall = tc.local_wall("ts")
    buckets = {
        "lead": 1 + F.floor(tc.hours_between("ts", "first_ts")),
        "hour": F.hour(wall),
        "weekday": F.weekday(wall),
        "holiday": is_public_holiday(F.to_date(wall)),
    }
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), b.cast("int").alias("bucket")) for d, b in buckets.items()]))
    error = F.col("yhat") - F.col("y")
    counted = rows.where("y is not null and yhat is not null")
    opened = counted.select(KEY, error.alias("e"), F.abs(F.col("yhat_snaive") - F.col("y")).alias("base"), each.alias("_b"))
    out = opened.groupBy(KEY, "_b.dimension", "_b.bucket").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(F.abs("e")).alias("MAE"), F.avg("e").alias("bias"), F.avg("base").alias("MAE_base")
    )
    return out.withColumn("gain", baseline_gain(F.col("MAE"), F.col("MAE_base")))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where issued forecasts go wrong, and whether they beat the seasonal naive there."""
    runs = agreed_forecasts(spark, data_dir, "yhat", "yhat_snaive")
    return errors_by_bucket(runs.join(load_hourly_series(spark, data_dir), [KEY, "ts"]))


CALIBRATION_SCHEMA = "series_id string, file_name string, issue_ts timestamp, factor double, hours bigint, coverage_pct double, corrected_pct double"


def _calibrate(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """One series: for every run, the share of errors inside its band before and after correction."""
    known = rows[rows["u"].notna()].sort_values("available", kind="stable")
    available, errors = known["available"].to_numpy(), known["u"].to_numpy()
    past, taken, out = np.empty(0), 0, []
    for (issued, name), run in rows.sort_values(["issued", "file_name"]).groupby(["issued", "file_name"]):
        upto = int(np.searchsorted(available, issued, side="right"))
        if upto > taken:
            past, taken = np.sort(np.concatenate([past, errors[taken:upto]]), kind="stable"), upto
        k = -(-percent * (len(past) + 1) // 100)
        factor = past[k - 1] if k <= len(past) else None
        u = run["u"].dropna().to_numpy()
        share = lambda limit: None if limit is None or not len(u) else 100.0 * np.count_nonzero(u <= limit) / len(u)
        out.append((run[KEY].iloc[0], name, run["issue_ts"].iloc[0], factor, len(u), share(1.0), share(factor)))
    return pd.DataFrame(out, columns=["series_id", "file_name", "issue_ts", "factor", "hours", "coverage_pct", "corrected_pct"])


def calibrated_runs(rows: DataFrame, percent: int = 95) -> DataFrame:
    """Widen or narrow each run's band by the errors of the series' earlier runs that were known at its issue.

    ``u`` is an error in units of the half-width on its side, so 1 is the edge of the band.  The factor is
    the smallest past ``u`` that covers ``percent`` of errors with the correction for few of them; it is
    null while there are too few.  A task holds the forecast hours of one series."""
    y, yhat, lo, hi = (F.col(c) for c in ("y", "yhat", "lo", "hi"))
    u = F.when(y >= yhat, (y - yhat) / (hi - yhat)).when(y < yhat, (yhat - y) / (yhat - lo))
    issued = F.unix_micros("issue_ts")
    # An error counts for runs issued after its own run and not before its hour has passed.
    available = F.greatest(issued + 1, F.unix_micros("ts") + HOUR_MICROS)
    inputs = rows.where("lo < yhat and yhat < hi").select(*RUN, "issue_ts", issued.alias("issued"), available.alias("available"), u.alias("u"))
    return inputs.groupBy(KEY).applyInPandas(lambda pdf: _calibrate(pdf, percent), CALIBRATION_SCHEMA)


def calibrate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands of issued forecasts corrected by earlier runs, with their coverage before and after."""
    runs = agreed_forecasts(spark, data_dir, "yhat", "lo", "hi")
    return calibrated_runs(runs.join(load_hourly_series(spark, data_dir), [KEY, "ts"], "left"))


def values_as_known(readings: DataFrame, hours: DataFrame, max_wait: int) -> DataFrame:
    """Hourly means as they were known on each day after ``end``: ``hours`` (key, ts, end) with ``known``,
    an array over 0 to ``max_wait`` days.

    Every reading is joined to its hour once, and its version of each day is picked while grouping, so
    readings are not copied for the days."""
    waits = range(max_wait + 1)
    hour = F.date_trunc("hour", "ts")
    value = F.nanvl("value", F.lit(None).cast("double")).alias("value")
    versions = readings.select(KEY, hour.alias("hour"), F.col("ts").alias("at"), value, "published_at")
    found = hours.withColumnRenamed("ts", "hour").join(versions, [KEY, "hour"])
    then = lambda w: F.when(F.col("published_at") <= tc.plus_hours("end", 24 * w), F.col("published_at"))
    latest = found.groupBy(KEY, "hour", "end", "at").agg(*[F.max_by("value", then(w)).alias(f"v{w}") for w in waits])
    means = latest.groupBy(KEY, "hour", "end").agg(*[F.avg(f"v{w}").alias(f"v{w}") for w in waits])
    return means.select(KEY, F.col("hour").alias("ts"), "end", F.array(*[f"v{w}" for w in waits]).alias("known"))


def settling(runs: DataFrame, readings: DataFrame, as_of, max_wait: int = 14) -> DataFrame:
    """Per series and day of waiting: how many runs can be scored and how far their MAE is from the last day's."""
    end = tc.plus_hours(F.max("ts").over(Window.partitionBy(*RUN)), 1)
    due = tc.ts_literal(tc.python_instant(as_of) - dt.timedelta(days=max_wait))
    steps = cut_lineage(runs.select(*RUN, "ts", "yhat", end.alias("end")).where(F.col("end") <= due))
    first, last = steps.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    if first is not None:
        # Readings outside the runs' hours need not be read.
        readings = readings.where(F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + HOUR_MICROS))))
    known = values_as_known(readings, steps.select(KEY, "ts", "end").distinct(), max_wait)
    rows = steps.join(known, [KEY, "ts", "end"], "left").withColumn("wait_days", F.explode(F.sequence(F.lit(0), F.lit(max_wait))))
    scores = score(rows.withColumn("y", F.get("known", F.col("wait_days"))), [*RUN, "wait_days"]).withColumn("MAE", F.bround("MAE", 3))
    final = F.max(F.when(F.col("wait_days") == max_wait, F.col("MAE"))).over(Window.partitionBy(*RUN))
    return scores.withColumn("_final", final).groupBy(KEY, "wait_days").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("valid").alias("valid_runs"),
        (100.0 * F.sum("points_compared") / F.sum("expected_points")).alias("known_pct"),
        F.avg(F.abs(F.col("MAE") - F.col("_final"))).alias("mae_shift"),
    )


def score_settling(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, max_wait: int = 14) -> DataFrame:
    """How scores of issued forecasts still change as late and revised readings arrive."""
    return settling(agreed_forecasts(spark, data_dir, "yhat"), read_readings(spark, data_dir), as_of, max_wait)


# Reference SQL (DuckDB): the errors of issued forecasts, each dimension on its own.
ERROR_BUCKETS_SQL = HOLIDAYS_CTE + """,
stored AS (
    SELECT series_id, file_name, yhat, yhat_snaive,
           CASE WHEN regexp_matches(ts, '[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}(:[0-9]{2})?|Z)$') THEN timezone('UTC', try_cast(ts AS TIMESTAMPTZ))
                ELSE try_cast(ts AS TIMESTAMP) END AS ts
    FROM issued_forecasts
    WHERE regexp_matches(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}[.]csv$')
      AND try_strptime(left(file_name, 15), '%Y-%m-%d_%H%M') IS NOT NULL),
starts AS (SELECT series_id, file_name, min(ts) AS first_ts FROM stored GROUP BY ALL),
steps AS (
    SELECT series_id, file_name, ts, any_value(yhat) AS yhat, any_value(yhat_snaive) AS yhat_snaive
    FROM stored WHERE ts IS NOT NULL GROUP BY ALL
    HAVING count(DISTINCT (yhat, yhat_snaive)) = 1),
counted AS (
    SELECT s.*, h.y, date_diff('hour', first_ts, s.ts) + 1 AS lead, timezone('Europe/Berlin', timezone('UTC', s.ts)) AS wall
    FROM steps s JOIN starts USING (series_id, file_name) JOIN series h ON h.series_id = s.series_id AND h.ts = s.ts
    WHERE h.y IS NOT NULL AND s.yhat IS NOT NULL),
parts AS (
    SELECT *, 'lead' AS dimension, lead AS bucket FROM counted
    UNION ALL SELECT *, 'hour', hour(wall) FROM counted
    UNION ALL SELECT *, 'weekday', isodow(wall) - 1 FROM counted
    UNION ALL SELECT *, 'holiday', CAST(CAST(wall AS DATE) IN (SELECT holiday_date FROM holidays) AS INT) FROM counted),
means AS (
    SELECT series_id, dimension, CAST(bucket AS INTEGER) AS bucket, count(*) AS hours, avg(abs(yhat - y)) AS MAE,
           avg(yhat - y) AS bias, avg(abs(yhat_snaive - y)) AS MAE_base
    FROM parts GROUP BY ALL)
SELECT *, 100 * (MAE_base - MAE) / (MAE_base + 1e-12) AS gain FROM means"""
