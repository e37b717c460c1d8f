"""Analyses of issued forecasts against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from voltline.plans.run_analysis import ERROR_BUCKETS_SQL, calibrated_runs, error_breakdown, settling
from voltline.plans.series_jobs import REPAIRED_SQL, repaired_series

from .compare import assert_same_rows, duckdb_rows

START = dt.datetime(2026, 1, 1)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize(("job", "sql", "keys"), [(repaired_series, REPAIRED_SQL, ["series_id", "ts"]), (error_breakdown, ERROR_BUCKETS_SQL, ["series_id", "dimension", "bucket"])])
def test_jobs_equal_sql(spark, sf_dir, job, sql, keys):
    found = job(spark, sf_dir)
    assert_same_rows(found.columns, found.collect(), *duckdb_rows(sf_dir, sql), keys)


def test_bands_are_corrected_by_earlier_known_errors_only(spark):
    draw = random.Random(3)
    rows = []
    for run in range(12):
        issued = START + dt.timedelta(hours=9 * run)  # runs overlap, so some errors are not known yet
        for step in range(24):
            y = draw.choice([None, *(100 + draw.gauss(0, 8) for _ in range(5))])
            lo = 100.0 if step == 5 else 95.0  # a band without a lower half is left out
            rows.append(("a", f"run{run}", issued, issued + step * HOUR, y, 100.0, lo, 104.0))
    rows.append(("b", "only", START, START, None, 1.0, 0.0, 2.0))
    found = calibrated_runs(spark.createDataFrame(rows, "series_id string, file_name string, issue_ts timestamp, ts timestamp, y double, yhat double, lo double, hi double"))
    found = {r.file_name: r for r in found.collect()}
    errors = [(f, i, t, (y - 100) / 4 if y >= 100 else (100 - y) / 5) for s, f, i, t, y, _, lo, _ in rows if s == "a" and lo < 100 and y is not None]
    with_factor = 0
    for run in range(12):
        row, now = found[f"run{run}"], START + dt.timedelta(hours=9 * run)
        past = sorted(u for _, i, t, u in errors if i < now and t + HOUR <= now)
        k = next(k for k in range(len(past) + 2) if 100 * k >= 95 * (len(past) + 1))
        factor = past[k - 1] if k <= len(past) else None
        own = [u for f, _, _, u in errors if f == f"run{run}"]
        share = lambda limit: 100 * sum(u <= limit for u in own) / len(own)
        assert row.factor == (None if factor is None else pytest.approx(factor)) and row.hours == len(own)
        assert row.coverage_pct == pytest.approx(share(1)) and row.corrected_pct == (None if factor is None else pytest.approx(share(row.factor)))
        with_factor += factor is not None
    assert with_factor > 5
    assert (found["only"].hours, found["only"].factor, found["only"].coverage_pct) == (0, None, None)


def test_scores_settle_as_readings_arrive(spark):
    draw = random.Random(5)
    day = dt.timedelta(days=1)
    runs = [("a", f"run{r}", START + r * day + h * HOUR, 50.0) for r in range(4) for h in range(12)]
    readings = []
    for h in range(100):
        for minute in (0, 30):
            at = START + h * HOUR + dt.timedelta(minutes=minute)
            for _ in range(draw.randrange(4)):  # first publication and revisions, also to no value
                readings.append(("a", at, draw.choice([None, 40.0, 47.0, 52.0, 60.0]), at + dt.timedelta(minutes=draw.randrange(1, 6000))))
    readings = list({(s, t, p): (s, t, v, p) for s, t, v, p in readings}.values())
    as_of = START + 2 * day + 12 * HOUR + 3 * day  # the last run has not waited long enough
    found = settling(
        spark.createDataFrame(runs, "series_id string, file_name string, ts timestamp, yhat double"),
        spark.createDataFrame(readings, "series_id string, ts timestamp, value double, published_at timestamp"),
        as_of, 3,
    )
    found = {r.wait_days: r for r in found.collect()}

    def run_mae(r, wait):
        end, errors = START + r * day + (12 + 24 * wait) * HOUR, []
        for h in range(12):
            hour, latest = START + r * day + h * HOUR, {}
            for _, t, v, p in sorted(readings, key=lambda x: x[3]):
                if hour <= t < hour + HOUR and p <= end:
                    latest[t] = v
            values = [v for v in latest.values() if v is not None]
            errors += [abs(sum(values) / len(values) - 50)] if values else []
        return len(errors), round(sum(errors) / len(errors), 3) if len(errors) / 12 >= 0.8 else None

    for wait in range(4):
        now, final = [run_mae(r, wait) for r in range(3)], [run_mae(r, 3) for r in range(3)]
        shifts = [abs(a[1] - b[1]) for a, b in zip(now, final, strict=True) if a[1] is not None and b[1] is not None]
        row = found[wait]
        assert (row.runs, row.valid_runs) == (3, sum(m is not None for _, m in now))
        assert row.known_pct == pytest.approx(100 * sum(n for n, _ in now) / 36)
        assert row.mae_shift == (pytest.approx(sum(shifts) / len(shifts), abs=2e-3) if shifts else None)
