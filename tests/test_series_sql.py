"""The series jobs agree with their reference SQL on the sf0.01 tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from voltline.plans import series_jobs as sj

CASES = [
    (sj.hourly_load_series, sj.HOURLY_SERIES_SQL, ["series_id", "ts"]),
    (sj.dedupe_last, sj.LATEST_READINGS_SQL, ["series_id", "ts"]),
    (sj.resample_hourly, sj.HOURLY_MEANS_SQL, ["series_id", "ts"]),
    (sj.fill_grid, sj.HOURLY_GRID_SQL, ["series_id", "ts"]),
    (sj.trim_trailing_nulls, sj.TRAILING_NULLS_SQL, ["series_id"]),
    (sj.forward_fill, sj.FORWARD_FILL_SQL, ["series_id", "ts"]),
    (sj.series_summary, sj.SERIES_SUMMARY_SQL, ["series_id"]),
    (sj.latest_rows, sj.LATEST_ROWS_SQL, ["series_id", "ts"]),
    (sj.training_window, sj.TRAINING_WINDOW_SQL, ["series_id", "ts"]),
    (sj.lag_features, sj.LAG_FEATURES_SQL, ["series_id", "ts"]),
    (sj.rolling_features, sj.ROLLING_FEATURES_SQL, ["series_id", "ts"]),
    (sj.data_quality, sj.DATA_QUALITY_SQL, ["series_id"]),
    (sj.to_local, sj.LOCAL_TIME_SQL, ["series_id", "ts"]),
    (sj.model_series, sj.MODEL_SERIES_SQL, ["series_id", "ts"]),
    (sj.holiday_calendar, sj.HOLIDAY_CALENDAR_SQL, ["holiday_date"]),
    (sj.calendar_columns, sj.CALENDAR_COLUMNS_SQL, ["series_id", "ts"]),
    (sj.cyclic_features, sj.CYCLIC_FEATURES_SQL, ["series_id", "ts"]),
    (sj.holidays_in_range, sj.HOLIDAYS_IN_RANGE_SQL, ["series_id", "holiday_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, keys):
    df = job(spark, sf_dir)
    rows = df.collect()
    cols, expected = duckdb_rows(sf_dir, sql)
    assert_same_rows(df.columns, rows, cols, expected, keys)
