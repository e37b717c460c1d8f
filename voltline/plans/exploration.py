"""Exploration jobs: date-filtered trend means, seasonal profiles and holidays in range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators import calendar as cal
from voltline.operators import profiles as pr
from voltline.operators import series as S
from voltline.plans.series_jobs import HOURLY_CTE as _HOURLY_CTE
from voltline.plans.series_jobs import load_hourly_series
from voltline.session import cut_lineage

KEY = "series_id"


def trend_means(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    series = S.filter_local_dates(load_hourly_series(spark, data_dir), date_from, date_to)
    return pr.trend_means(series).select(KEY, "ts", "y", "mean_24", "mean_168")


def _periods(spark, data_dir, date_from, date_to) -> DataFrame:
    return S.prior_year_window(load_hourly_series(spark, data_dir), date_from, date_to)


def week_hour_profile(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return pr.profile(_periods(spark, data_dir, date_from, date_to), "h_w")


def weekday_profile(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return pr.profile(_periods(spark, data_dir, date_from, date_to), "dow")


def month_profile(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return pr.profile(_periods(spark, data_dir, date_from, date_to), "month")


def history_profiles(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Whole exploration view per series, one long table: the three profiles as
    ``(profile, slot, y_mean, y_mean_prev)`` rows, with the series' holiday count in range and
    the trend means of its latest selected hour."""
    # Both are read several times, so the series and the sums of its profiles are made once and stored.
    hourly = cut_lineage(load_hourly_series(spark, data_dir))
    series = S.filter_local_dates(hourly, date_from, date_to)
    cells = cut_lineage(pr.profile_cells(S.prior_year_window(hourly, date_from, date_to)))
    parts = []
    for name, slot in (("week_hour", "h_w"), ("weekday", "dow"), ("month", "month")):
        parts.append(pr.profile_of_cells(cells, slot).select(KEY, F.lit(name).alias("profile"), F.col(slot).alias("slot"), "y_mean", "y_mean_prev"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    hols = cal.holidays_in_range(series).groupBy(KEY).agg(F.count(F.lit(1)).alias("holidays_in_range"))
    # The latest hour's means reach back 168 rows.
    trend = pr.trend_means(S.latest_rows(series, 168)).groupBy(KEY).agg(
        F.max_by("mean_24", "ts").alias("latest_mean_24"), F.max_by("mean_168", "ts").alias("latest_mean_168")
    )
    return out.join(hols, KEY, "left").join(trend, KEY, "left").withColumn(
        "holidays_in_range", F.coalesce("holidays_in_range", F.lit(0))
    )


# Reference SQL (DuckDB) for the exploration jobs without a date range: each series' whole span
# is the current period and the same span one year earlier the prior period.
_PERIODS_CTE = _HOURLY_CTE + """,
local AS (SELECT *, timezone('Europe/Berlin', ts AT TIME ZONE 'UTC') AS lw FROM series),
spans AS (SELECT *, CAST(lw AS DATE) AS d, min(CAST(lw AS DATE)) OVER (PARTITION BY series_id) AS dmin,
                 max(CAST(lw AS DATE)) OVER (PARTITION BY series_id) AS dmax FROM local),
periods AS (SELECT *, 'current' AS period FROM spans
            UNION ALL
            SELECT *, 'prior' AS period FROM spans
            WHERE d >= CAST(dmin - INTERVAL 1 YEAR AS DATE) AND d <= CAST(dmax - INTERVAL 1 YEAR AS DATE)),
cal AS (SELECT *, isodow(lw) - 1 AS dow, hour(lw) AS hr, month(lw) AS mon FROM periods)
"""


def _profile_sql(slot_expr: str, name: str, first: int, count: int) -> str:
    return _PERIODS_CTE + f""",
agg AS (SELECT series_id, {slot_expr} AS slot,
               avg(y) FILTER (WHERE period = 'current') AS y_mean,
               avg(y) FILTER (WHERE period = 'prior') AS y_mean_prev
        FROM cal GROUP BY ALL),
spine AS (SELECT DISTINCT series_id, CAST(unnest(range({first}, {first + count})) AS INTEGER) AS slot
          FROM cal WHERE period = 'current')
SELECT s.series_id, s.slot AS {name}, a.y_mean, a.y_mean_prev
FROM spine s LEFT JOIN agg a ON a.series_id = s.series_id AND a.slot = s.slot"""


WEEK_HOUR_PROFILE_SQL = _profile_sql("24 * dow + hr", "h_w", 0, 168)
WEEKDAY_PROFILE_SQL = _profile_sql("dow", "dow", 0, 7)
MONTH_PROFILE_SQL = _profile_sql("mon", "month", 1, 12)

TREND_MEANS_SQL = _HOURLY_CTE + """
SELECT series_id, ts, y,
       avg(y) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS mean_24,
       avg(y) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS mean_168
FROM series"""
