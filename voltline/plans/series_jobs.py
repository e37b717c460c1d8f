"""Jobs over the hourly series built from landed meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltline.functions import timecols as tc
from voltline.operators import calendar as cal
from voltline.operators import features as feat
from voltline.operators import series as S
from voltline.operators.folds import filled_grid
from voltline.operators.quality import data_quality_from_hourly
from voltline.plans import DEFAULT_AS_OF
from voltline.session import configure_session, cut_lineage, task_partitions
from voltline.sources.tables import read_readings


def load_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series (series_id, ts, y) of every metered series in ``data_dir``."""
    configure_session(spark)
    return S.hourly_series(read_readings(spark, data_dir))


def load_prepared_series(spark: SparkSession, data_dir: str, days: int | None = None) -> DataFrame:
    """The hourly series with its forward fill (``y_filled``, ``source_ts``), materialised once in the
    checkpoint folder for jobs that read it many times.

    With ``days`` only that many days before each series' last hour are sure to be there; older readings
    are neither built nor stored.
    """
    configure_session(spark)
    readings = read_readings(spark, data_dir)
    return cut_lineage(filled_grid(S.hourly_series(readings))) if days is None else S.recent_hours(readings, 24 * int(days))


def hourly_load_series(spark: SparkSession, data_dir: str, series_table: str | None = None) -> DataFrame:
    """The clean hourly series; with ``series_table`` the rows are also upserted into that
    table by ``(series_id, ts)`` (a rerun adds no duplicates)."""
    series = load_hourly_series(spark, data_dir)
    if series_table:
        from voltline.sources.series_store import upsert

        # The whole grid is written, so that values withdrawn at its end are overwritten with nulls.
        upsert(fill_grid(spark, data_dir).select("series_id", "ts", "y"), series_table)
    return series


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return S.dedupe_last(read_readings(spark, data_dir))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return S.resample_hourly(read_readings(spark, data_dir))


def fill_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    hourly = S.hourly_stats(read_readings(spark, data_dir))
    return S.fill_grid(hourly)


def model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return S.model_series(read_readings(spark, data_dir))


def trim_trailing_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    hourly = S.hourly_stats(read_readings(spark, data_dir))
    return S.trim_trailing_nulls(S.fill_grid(hourly))


def _default_range(as_of, start, end, tz):
    end_i = tc.local_wall_to_utc(end, tz) if end is not None else tc.python_instant(as_of)
    if start is not None:
        start_i = tc.local_wall_to_utc(start, tz)
    else:
        wall_end = tc.utc_to_local_wall(end_i, tz)
        start_i = tc.local_wall_to_utc(tc.minus_calendar_years(wall_end, 1), tz)
    return start_i, end_i


def filter_time_range(
    spark: SparkSession, data_dir: str, start=None, end=None, as_of=DEFAULT_AS_OF, tz: str = tc.DEFAULT_TZ
) -> DataFrame:
    """Hourly series within an inclusive local range; by default one calendar year up to ``as_of``."""
    lo, hi = _default_range(as_of, start, end, tz)
    return S.filter_time_range(load_hourly_series(spark, data_dir), lo, hi)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.forward_fill(load_hourly_series(spark, data_dir))


def repaired_series(spark: SparkSession, data_dir: str, max_dev: float = 0.4) -> DataFrame:
    return S.repaired_series(load_hourly_series(spark, data_dir), max_dev)


def to_local(spark: SparkSession, data_dir: str, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    return S.to_local(load_hourly_series(spark, data_dir), tz)


def training_window(spark: SparkSession, data_dir: str, win_days: int = 90) -> DataFrame:
    return S.training_window(load_hourly_series(spark, data_dir), win_days)


def filter_local_dates(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return S.filter_local_dates(load_hourly_series(spark, data_dir), date_from, date_to)


def prior_year_window(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return S.prior_year_window(load_hourly_series(spark, data_dir), date_from, date_to).select(
        "series_id", "period", "ts", "y"
    )


def data_quality(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, last_days: int = 90, tz: str = tc.DEFAULT_TZ
) -> DataFrame:
    configure_session(spark)
    hourly = S.hourly_stats(read_readings(spark, data_dir), partitions=task_partitions(spark))
    return data_quality_from_hourly(hourly, as_of, last_days, tz)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_summary(load_hourly_series(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str, n: int = 72) -> DataFrame:
    return S.latest_rows(load_hourly_series(spark, data_dir), n)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.holiday_calendar(load_hourly_series(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_columns(load_hourly_series(spark, data_dir))


def cyclic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.cyclic_features(load_hourly_series(spark, data_dir))


def exog_flags(spark: SparkSession, data_dir: str, H: int = 24) -> DataFrame:
    return cal.exog_flags(load_hourly_series(spark, data_dir), H)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = S.forward_fill(load_hourly_series(spark, data_dir))
    return feat.lag_features(filled).select("series_id", "ts", "y_filled", "lag_24h", "lag_48h", "lag_168h")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = S.forward_fill(load_hourly_series(spark, data_dir))
    return feat.rolling_features(filled).select("series_id", "ts", "rolling_mean_24h", "rolling_mean_168h")


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.supervised_frame(load_hourly_series(spark, data_dir))


def feature_row(spark: SparkSession, data_dir: str, H: int = 24) -> DataFrame:
    return feat.feature_row(load_hourly_series(spark, data_dir), H)


def holidays_in_range(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    series = S.filter_local_dates(load_hourly_series(spark, data_dir), date_from, date_to)
    return cal.holidays_in_range(series)



# Reference SQL (DuckDB) for the series jobs, over views named after the landed tables.
# Instants are compared as UTC wall times.
HOURLY_CTE = """
WITH r AS (
    SELECT series_id, timezone('UTC', ts) AS ts, published_at,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM load_readings),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY published_at DESC) AS rn,
           count(DISTINCT published_at) OVER (PARTITION BY series_id, ts) AS versions
    FROM r),
kept AS (SELECT series_id, ts, value, published_at, versions FROM versions WHERE rn = 1),
hourly AS (
    SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS y,
           count(value) AS n_values, count(*) AS n_readings
    FROM kept GROUP BY ALL),
bounds AS (
    SELECT series_id, min(ts) AS t0, max(ts) AS t1, max(ts) FILTER (WHERE y IS NOT NULL) AS tv
    FROM hourly GROUP BY ALL),
full_grid AS (
    SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM bounds),
series AS (
    SELECT g.series_id, g.ts, h.y
    FROM full_grid g JOIN bounds b USING (series_id) LEFT JOIN hourly h USING (series_id, ts)
    WHERE b.tv IS NULL OR g.ts <= b.tv),
filled AS (
    SELECT *, last_value(y IGNORE NULLS) OVER w AS y_filled,
           last_value(CASE WHEN y IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS source_ts
    FROM series
    WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

HOURLY_SERIES_SQL = HOURLY_CTE + "SELECT series_id, ts, y FROM series"

REPAIRED_SQL = HOURLY_CTE + """,
usual AS (
    SELECT series_id, ts + to_hours(168 * k) AS ts, median(y) AS usual FROM series, range(1, 9) AS r(k) GROUP BY ALL),
judged AS (
    SELECT s.series_id, s.ts, s.y, u.usual,
           CASE WHEN s.y IS NULL THEN 'gap' WHEN abs(s.y - u.usual) > 0.4 * abs(u.usual) THEN 'outlier' ELSE 'ok' END AS status
    FROM series s LEFT JOIN usual u USING (series_id, ts))
SELECT *, CASE WHEN status = 'ok' THEN y ELSE usual END AS y_repaired FROM judged"""

LATEST_READINGS_SQL = HOURLY_CTE + "SELECT series_id, ts, value, timezone('UTC', published_at) AS published_at, versions FROM kept"

HOURLY_MEANS_SQL = HOURLY_CTE + "SELECT series_id, ts, y, n_values, n_readings FROM hourly"

HOURLY_GRID_SQL = HOURLY_CTE + """
SELECT g.series_id, g.ts, h.y, h.ts IS NULL AS is_gap
FROM full_grid g LEFT JOIN hourly h USING (series_id, ts)"""

TRAILING_NULLS_SQL = HOURLY_CTE + """
SELECT series_id, tv AS last_valid_ts,
       CASE WHEN tv IS NULL THEN 0 ELSE CAST(date_diff('hour', tv, t1) AS BIGINT) END AS trailing_null_hours,
       t1 AS grid_end
FROM bounds"""

FORWARD_FILL_SQL = HOURLY_CTE + "SELECT series_id, ts, y, y_filled, source_ts FROM filled"

SERIES_SUMMARY_SQL = HOURLY_CTE + """
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(y, ts) AS last_value,
       count(*) AS hours, count(*) FILTER (WHERE y IS NULL) AS null_hours
FROM series GROUP BY ALL"""

LATEST_ROWS_SQL = HOURLY_CTE + """
SELECT series_id, CAST(count(*) OVER (PARTITION BY series_id) - rn + 1 AS INTEGER) AS pos, ts, y
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM series)
WHERE rn <= 72"""

TRAINING_WINDOW_SQL = HOURLY_CTE + """
SELECT series_id, ts,
       last_value(y IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
FROM (SELECT *, max(ts) OVER (PARTITION BY series_id) AS t_end FROM series)
WHERE ts > t_end - INTERVAL 2160 HOUR"""

LAG_FEATURES_SQL = HOURLY_CTE + """
SELECT series_id, ts, y_filled,
       lag(y_filled, 24) OVER w AS lag_24h, lag(y_filled, 48) OVER w AS lag_48h,
       lag(y_filled, 168) OVER w AS lag_168h
FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts)"""

ROLLING_FEATURES_SQL = HOURLY_CTE + """
SELECT series_id, ts,
       CASE WHEN count(y_filled) OVER w24 = 24 THEN avg(y_filled) OVER w24 END AS rolling_mean_24h,
       CASE WHEN count(y_filled) OVER w168 = 168 THEN avg(y_filled) OVER w168 END AS rolling_mean_168h
FROM filled
WINDOW w24 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)"""

DATA_QUALITY_SQL = HOURLY_CTE + """,
raw AS (SELECT series_id, count(*) AS n_raw, count(DISTINCT ts) AS n_ts FROM r GROUP BY ALL),
last AS (SELECT series_id, max(ts) AS L FROM series GROUP BY ALL),
missing AS (SELECT s.series_id, count(*) FILTER (WHERE s.y IS NULL) AS missing_last
            FROM series s JOIN last l USING (series_id)
            WHERE s.ts >= l.L - INTERVAL 2160 HOUR AND s.ts <= l.L GROUP BY ALL)
SELECT l.series_id, timezone('Europe/Berlin', l.L AT TIME ZONE 'UTC') AS last_local,
       epoch(TIMESTAMP '2026-01-25 00:00:00' - l.L) / 3600.0 AS lag_hours,
       coalesce(m.missing_last, 0) AS missing_last, CAST(2160 AS BIGINT) AS expected_last,
       100.0 * (1 - coalesce(m.missing_last, 0) / 2160.0) AS coverage_last_pct,
       raw.n_raw - raw.n_ts AS duplicates_total, 'Europe/Berlin' AS timezone, 90 AS window_days
FROM last l LEFT JOIN missing m USING (series_id) LEFT JOIN raw USING (series_id)"""

LOCAL_TIME_SQL = HOURLY_CTE + """
SELECT series_id, ts, y, timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS local_ts,
       CAST(round(epoch(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') - ts) / 60) AS INTEGER) AS utc_offset_minutes
FROM series"""

MODEL_SERIES_SQL = HOURLY_CTE + """,
on_hour AS (SELECT series_id, ts, value AS y FROM kept WHERE ts = date_trunc('hour', ts)),
span AS (SELECT series_id, min(ts) AS a, max(ts) AS b FROM on_hour GROUP BY ALL),
mgrid AS (SELECT series_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span)
SELECT g.series_id, g.ts, o.y FROM mgrid g LEFT JOIN on_hour o USING (series_id, ts)"""

# Nationwide holidays stated in SQL: fixed dates, Easter-based dates by the Gregorian computus,
# Reformation Day in 2017 and Repentance Day up to 1994, for every local year of the data.
HOLIDAYS_CTE = HOURLY_CTE + """,
years AS (SELECT DISTINCT CAST(year(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC')) AS INTEGER) AS y FROM series),
c1 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
c2 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM c1),
c3 AS (SELECT *, (19 * a + b - d - (b - f + 1) // 3 + 15) % 30 AS h FROM c2),
c4 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM c3),
c5 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM c4),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS es FROM c5),
holidays AS (
    SELECT DISTINCT holiday_date FROM (
        SELECT make_date(y, mm, dd) AS holiday_date
        FROM years, (VALUES (1, 1), (5, 1), (10, 3), (12, 25), (12, 26)) AS f(mm, dd)
        UNION ALL SELECT CAST(es + to_days(o) AS DATE) FROM easter, (VALUES (-2), (1), (39), (50)) AS t(o)
        UNION ALL SELECT make_date(y, 10, 31) FROM years WHERE y = 2017
        UNION ALL SELECT CAST(make_date(y, 11, 22) - to_days((isodow(make_date(y, 11, 22)) - 1 - 2 + 7) % 7) AS DATE)
                  FROM years WHERE y <= 1994))
"""

HOLIDAY_CALENDAR_SQL = HOLIDAYS_CTE + "SELECT holiday_date FROM holidays"

CALENDAR_COLUMNS_SQL = HOLIDAYS_CTE + """,
loc AS (SELECT *, timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS lw FROM series)
SELECT series_id, ts, y, CAST(isodow(lw) - 1 AS INTEGER) AS dow, CAST(hour(lw) AS INTEGER) AS hour,
       CAST(month(lw) AS INTEGER) AS month,
       CAST(lw AS DATE) IN (SELECT holiday_date FROM holidays) AS is_hol,
       CAST(24 * (isodow(lw) - 1) + hour(lw) AS INTEGER) AS h_w
FROM loc"""

CYCLIC_FEATURES_SQL = HOLIDAYS_CTE + """,
loc AS (SELECT *, timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS lw FROM series)
SELECT series_id, ts,
       sin(2 * pi() * hour(lw) / 24) AS hour_sin, cos(2 * pi() * hour(lw) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(lw) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(lw) - 1) / 7) AS dow_cos,
       sin(2 * pi() * (month(lw) - 1) / 12) AS month_sin, cos(2 * pi() * (month(lw) - 1) / 12) AS month_cos,
       CAST(isodow(lw) >= 6 AS INTEGER) AS is_weekend,
       CAST(CAST(lw AS DATE) IN (SELECT holiday_date FROM holidays) AS INTEGER) AS is_holiday
FROM loc"""

EXOG_FLAGS_SQL = HOLIDAYS_CTE.replace(
    "years AS (SELECT DISTINCT CAST(year(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC')) AS INTEGER) AS y FROM series)",
    "years AS (SELECT DISTINCT CAST(year(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC')) AS INTEGER) AS y FROM "
    "(SELECT ts FROM series UNION ALL SELECT ts + INTERVAL 24 HOUR FROM series))",
) + """,
rows_ AS (SELECT series_id, ts, false AS is_future FROM series
          UNION ALL
          SELECT series_id, max(ts) + to_hours(CAST(h AS BIGINT)), true
          FROM series, range(1, 25) AS r(h) GROUP BY series_id, h),
loc AS (SELECT *, timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS lw FROM rows_)
SELECT series_id, ts, is_future, CAST(isodow(lw) >= 6 AS INTEGER) AS is_weekend,
       CAST(CAST(lw AS DATE) IN (SELECT holiday_date FROM holidays) AS INTEGER) AS is_hol
FROM loc"""

TIME_RANGE_SQL = HOURLY_CTE + """
SELECT series_id, ts, y FROM series
WHERE ts >= TIMESTAMP '2025-01-25 00:00:00' AND ts <= TIMESTAMP '2026-01-25 00:00:00'"""

HOLIDAYS_IN_RANGE_SQL = HOLIDAYS_CTE + """
SELECT DISTINCT series_id, CAST(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS DATE) AS holiday_date
FROM series
WHERE CAST(timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS DATE) IN (SELECT holiday_date FROM holidays)"""
