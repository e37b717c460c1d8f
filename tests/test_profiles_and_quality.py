"""Reports per series from sums, without a row for every hour."""

import datetime as dt

from pyspark.sql import functions as F

from voltline.operators import profiles as pr
from voltline.operators.quality import data_quality_from_hourly

START = dt.datetime(2026, 1, 5, 7)


def test_missing_hours_are_counted_without_building_them(spark):
    hours = [h for h in range(100) if h not in (20, 60, 76, 90)]
    rows = [("a", START + dt.timedelta(hours=h), None if h in (80, 99) else 1.0, 3, 2) for h in hours]
    hourly = spark.createDataFrame(rows, "series_id string, ts timestamp, y double, n_raw long, n_readings long")
    report = data_quality_from_hourly(hourly, "2026-01-10 00:00:00", last_days=1)
    # The last value is that of hour 98, so hours 74 to 98 count.
    assert [(r.missing_last, r.duplicates_total) for r in report.collect()] == [(3, len(hours))]
    assert "Generate" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_all_profiles_follow_from_the_same_sums(spark):
    rows = [("a", START + dt.timedelta(hours=h), float(h), "current") for h in range(24 * 40)]
    periods = spark.createDataFrame(rows, "series_id string, ts timestamp, y double, period string")
    cells = pr.profile_cells(periods)
    months = {r.month: r.y_mean for r in pr.profile_of_cells(cells, "month").collect()}
    january = [y for _, ts, y, _ in rows if ts < dt.datetime(2026, 1, 31, 23)]
    assert len(months) == 12 and months[1] == sum(january) / len(january) and months[3] is None
    assert pr.profile_of_cells(cells, "h_w").where(F.col("y_mean").isNotNull()).count() == 168
