"""Laws of the backtests: no look-ahead past a cutoff, and results independent of partitioning."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import hourly
from voltline.operators import baselines as B
from voltline.operators import sarima as sar
from voltline.operators.folds import FoldSpec, fold_table

START = dt.datetime(2025, 9, 1)
SPEC = FoldSpec(H=24, win_days=20, eval_days=10, step_hours=24)


def _values(seed, n=24 * 45):
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    v = 1000 + 100 * np.sin(2 * np.pi * i / 24) + 30 * np.sin(2 * np.pi * i / 168) + rng.normal(0, 5, n)
    out = list(v)
    for j in range(200, 230):  # a gap of 30 hours
        out[j] = None
    return out


def _changed_after(values, cut):
    return [v if (i <= cut or v is None) else v * 3 + 7 for i, v in enumerate(values)]


def _rows(df, cut_ts):
    return sorted(
        (r.series_id, r.k, r.h, r.asDict().get("model", ""), None if r.yhat is None else round(r.yhat, 9))
        for r in df.where(F.col("cutoff") <= F.lit(cut_ts)).collect()
    )


def test_baseline_forecasts_do_not_look_ahead(spark):
    values = _values(1)
    cut = len(values) - 24 * 6  # changes start five days before the end
    cut_ts = START + dt.timedelta(hours=cut)
    a = B.baseline_forecasts(hourly(spark, values, start=START), SPEC, with_actual=False)
    b = B.baseline_forecasts(hourly(spark, _changed_after(values, cut), start=START), SPEC, with_actual=False)
    ra, rb = _rows(a, cut_ts), _rows(b, cut_ts)
    assert ra and ra == rb


def test_refit_forecasts_do_not_look_ahead(spark):
    values = _values(2)
    cut = len(values) - 24 * 6
    cut_ts = START + dt.timedelta(hours=cut)

    def forecasts(vals):
        s = hourly(spark, vals, start=START)
        fit = sar.fit_moments(sar.sarima_moments(s, SPEC, 168), 168).where("fit_ok")
        return sar.forecast_from_params(s, SPEC, fit, fold_table(s, SPEC), m=168)

    ra, rb = _rows(forecasts(values), cut_ts), _rows(forecasts(_changed_after(values, cut)), cut_ts)
    assert ra and ra == rb
