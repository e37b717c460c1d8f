"""Multi-season forecasts, band episodes and special-day factors against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators import sarima as sar
from voltline.operators.folds import FoldSpec
from voltline.operators.scenarios import special_day_factors
from voltline.plans.model_jobs import latest_folds

from .helpers import hourly

START = dt.datetime(2026, 3, 20)


@pytest.mark.parametrize(("m", "phi"), [(24, 0.9), (168, -0.5), (24, 1.0)])
def test_forecast_over_many_seasons_equals_a_loop(spark, m, phi):
    draw = random.Random(m)
    y = [100 + 10 * draw.random() for _ in range(500)]
    series = hourly(spark, y, START, other=False)
    params = spark.createDataFrame([("a", 0, phi, 3.0, -7.0, 4.0, m)], "series_id string, k int, phi double, b_weekend double, b_hol double, sigma2 double, m int")
    folds = latest_folds(series, spark.createDataFrame([("a", 15)], "series_id string, win_days int"))
    rows = sar.forecast_from_params(series, FoldSpec(H=400, latest=True), params, folds).orderBy("h").collect()
    stamps = spark.range(900).select(tc.plus_hours(F.lit(START), F.col("id")).alias("ts"))
    x = np.array([[r[0], r[1]] for r in stamps.orderBy("ts").select(*sar.exog(F.col("ts"))).collect()])
    beta, known, T = np.array([3.0, -7.0]), list(y), len(y) - 1
    r = y[T] - y[T - m] - beta @ (x[T] - x[T - m])
    psi = [sum(phi ** (j - k * m) for k in range(j // m + 1)) for j in range(400)]
    for row in rows:
        t = T + row.h
        known.append(known[t - m] + beta @ (x[t] - x[t - m]) + phi**row.h * r)
        half = sar.Z95 * np.sqrt(4.0 * sum(p * p for p in psi[: row.h]))
        assert row.yhat == pytest.approx(known[t]) and row.hi - row.yhat == pytest.approx(half)
        assert row.last_season_mw == pytest.approx(known[t - m])
        assert row.weekend_mw == pytest.approx(3.0 * (x[t][0] - x[t - m][0]))
        assert row.holiday_mw == pytest.approx(-7.0 * (x[t][1] - x[t - m][1]))


def test_special_day_factors_equal_a_loop(spark):
    draw = random.Random(6)
    y = [draw.choice([None, *range(50, 60)]) for _ in range(24 * 60)]
    series = hourly(spark, y, START, other=False)
    day = lambda d: dt.date(2026, 4, d)
    days = [(day(3), "holiday", None), (day(3), " Bridge\t", None), (day(10), "HOLIDAY", None), (day(10), "holiday", None), (day(20), "event", "north"), (day(24), "event", None), (dt.date(2020, 1, 1), "old", None)]
    found = {r.kind: (r.days, r.factor) for r in special_day_factors(series, spark.createDataFrame(days, "day date, kind string, region string")).collect()}
    kinds = {day(3): ["holiday", "bridge"], day(10): ["holiday"], day(24): ["event"]}
    local = [(START + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Berlin")).date() for h in range(len(y))]
    sums = {}
    for h, value in enumerate(y):
        around = [y[i] for i in (h - 168, h + 168) if 0 <= i < len(y) and y[i] is not None and local[i] not in kinds]
        for kind in kinds.get(local[h], []) if value is not None and around else []:
            s = sums.setdefault(kind, [set(), 0.0, 0.0])
            s[0].add(local[h])
            s[1] += value
            s[2] += sum(around) / len(around)
    assert found == {k: (len(d), pytest.approx(a / b)) for k, (d, a, b) in sums.items()}
