"""Seasonal AR and forest forecasters: known values, planted parameters and laws."""

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from tests.helpers import SERIES_SCHEMA, hourly
from voltline.operators import sarima as sar
from voltline.operators.folds import FoldSpec
from voltline.plans.model_jobs import latest_folds

PHI = 0.9203982465775
SIGMA = 649.1864827128


def test_stored_parameters_reproduce_known_forecast(spark):
    # 400 hours in February 2026: no holiday and no clock change, so every z is 0
    start = dt.datetime(2026, 2, 1, 0, 0)
    values = [50000.0] * 400
    T = 399
    values[T] = 50000.0 - 1935.70
    values[T + 1 - 168] = 53194.51
    s = hourly(spark, values, start=start, other=False)
    params = spark.createDataFrame(
        [("a", 0, PHI, 0.0, 0.0, SIGMA**2, 168)],
        "series_id string, k int, phi double, b_weekend double, b_hol double, sigma2 double, m int",
    )
    folds = latest_folds(s, spark.createDataFrame([("a", 90)], "series_id string, win_days int"))
    out = sar.forecast_from_params(s, FoldSpec(H=24, latest=True), params, folds).orderBy("h").collect()
    assert len(out) == 24
    assert out[0].yhat == pytest.approx(51412.895114, abs=1e-5)
    assert out[0].hi == pytest.approx(52685.277239, abs=1e-5)
    assert out[0].ts == start + dt.timedelta(hours=400)


def _simulate(seed, n_hours=2400, phi=0.92, beta_hol=-8000.0, sigma=650.0):
    """Invented load with a weekly season, a holiday effect and AR(1) seasonal differences."""
    rng = np.random.default_rng(seed)
    start = dt.datetime(2025, 10, 12, 0, 0)
    holidays = {dt.date(2025, 10, 3), dt.date(2025, 12, 25), dt.date(2025, 12, 26), dt.date(2026, 1, 1)}
    berlin = ZoneInfo("Europe/Berlin")
    ts = [start + dt.timedelta(hours=i) for i in range(n_hours)]
    local = [t.replace(tzinfo=dt.timezone.utc).astimezone(berlin) for t in ts]
    hol = np.array([1.0 if t.date() in holidays else 0.0 for t in local])
    wkd = np.array([1.0 if t.weekday() >= 5 else 0.0 for t in local])
    y = np.zeros(n_hours)
    y[:168] = 50000 + 5000 * np.sin(np.arange(168) * 2 * np.pi / 24) + beta_hol * hol[:168]
    r = 0.0
    for t in range(168, n_hours):
        r = phi * r + rng.normal(0, sigma)
        y[t] = y[t - 168] + beta_hol * (hol[t] - hol[t - 168]) + r
    return ts, y, np.stack([wkd, hol], axis=1)


def _brute_force_cls(y, x, win, m=168, iterations=2000):
    """Conditional least squares directly on the hours of the last window (both regressors)."""
    y, x = y[-win:], x[-win:]
    d = y[m:] - y[:-m]
    z = x[m:] - x[:-m]
    u_d, v_d, u_z, v_z = d[1:], d[:-1], z[1:], z[:-1]
    phi, b = 0.0, np.zeros(2)
    for _ in range(iterations):
        wd, wz = u_d - phi * v_d, u_z - phi * v_z
        b = np.linalg.lstsq(wz, wd, rcond=None)[0]
        ru, rv = u_d - u_z @ b, v_d - v_z @ b
        phi = (ru @ rv) / (rv @ rv)
    e = (u_d - u_z @ b) - phi * (v_d - v_z @ b)
    return phi, b, float(e @ e / len(e))


def test_refit_recovers_planted_parameters_and_matches_brute_force(spark):
    rows = []
    truth = {}
    for i in range(3):
        ts, y, x = _simulate(seed=i)
        rows += [(f"s{i}", t, float(v)) for t, v in zip(ts, y)]
        truth[f"s{i}"] = _brute_force_cls(y, x, 2160)
    s = spark.createDataFrame(rows, SERIES_SCHEMA)
    spec = FoldSpec(H=24, win_days=90, latest=True)
    fit = {r.series_id: r for r in sar.fit_moments(sar.sarima_moments(s, spec, 168), 168).collect()}
    for sid, (phi, b, s2) in truth.items():
        r = fit[sid]
        assert r.fit_ok
        assert r.phi == pytest.approx(phi, rel=1e-4)
        assert r.b_weekend == pytest.approx(b[0], rel=1e-4)
        assert r.b_hol == pytest.approx(b[1], rel=1e-4)
        assert r.sigma2 == pytest.approx(s2, rel=1e-4)
        assert r.phi == pytest.approx(0.92, abs=0.04)
        assert r.b_hol == pytest.approx(-8000, rel=0.1)
        assert np.sqrt(r.sigma2) == pytest.approx(650, rel=0.1)


def _wave(n, noise=0.0, seed=0):
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    return 50000 + 2000 * np.sin(2 * np.pi * (i % 24) / 24) + 500 * np.cos(2 * np.pi * (i % 168) / 168) + noise * rng.normal(size=n)
