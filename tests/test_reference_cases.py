"""Known cases of hourly load forecasting, restated for many series at once."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import BERLIN_2026, UTC_2026, hourly, only
from voltline.functions.holidays import easter_sunday
from voltline.operators import baselines as B
from voltline.operators import scenarios as sc
from voltline.operators.features import feature_row, supervised_frame
from voltline.operators.folds import FoldSpec, walk_forward_folds
from voltline.operators.quality import data_quality
from voltline.operators.scoring import score, smape_terms, summarize_scores


def test_data_quality_counts_one_missing_hour(spark):
    values = [1.0] * 24
    values[5] = None
    s = hourly(spark, values, start=BERLIN_2026)
    dups = spark.createDataFrame([("a", 0)], "series_id string, duplicates_total long")
    row = only(data_quality(s, dups, as_of="2026-01-02 00:00:00", last_days=1)).first()
    assert row.expected_last == 24
    assert row.missing_last == 1
    assert math.isclose(row.coverage_last_pct, 100 * (1 - 1 / 24))
    assert row.duplicates_total == 0
    assert row.last_local == dt.datetime(2026, 1, 1, 23, 0)


def test_supervised_frame_drops_warm_up(spark):
    s = hourly(spark, [50000 + i for i in range(220)])
    rows = only(supervised_frame(s)).orderBy("ts").collect()
    assert len(rows) == 52
    assert rows[0].ts == UTC_2026 + dt.timedelta(hours=168)
    assert all(v is not None for r in rows for v in r)


def test_feature_row_uses_history_only(spark):
    s = hourly(spark, list(range(220)))
    first = only(feature_row(s)).orderBy("ts").first()
    assert first.ts == UTC_2026 + dt.timedelta(hours=220)
    assert first.lag_24h == 196
    assert first.lag_48h == 172
    assert first.lag_168h == 52
    assert first.rolling_mean_24h == pytest.approx(207.5)
    assert first.rolling_mean_168h == pytest.approx(135.5)


def _scored(spark, rows, nominal=0.95, **kw):
    df = spark.createDataFrame(rows, "g string, y double, yhat double, base double, lo double, hi double, scale double")
    return score(df, ["g"], base="base", lo="lo", hi="hi", nominal=nominal, mase_scale="scale", **kw).first()


def test_smape_of_two_points(spark):
    r = _scored(spark, [("g", 100.0, 110.0, None, None, None, None), ("g", 200.0, 180.0, None, None, None, None)])
    assert r.sMAPE == pytest.approx(200 * (10 / 210 + 20 / 380) / 2)


def test_smape_zero_denominator_counts_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "y double, yhat double")
    assert df.select(smape_terms(F.col("y"), F.col("yhat"))).first()[0] == 0.0


def test_mase_against_in_sample_scale(spark):
    # in-sample 10, 12, 14, 16 with m = 1 gives a scale of 2; errors 1 and 1 give MAE 1
    r = _scored(spark, [("g", 12.0, 11.0, None, None, None, 2.0), ("g", 14.0, 15.0, None, None, None, 2.0)])
    assert r.MASE == pytest.approx(0.5)


def test_seasonal_naive_wraps_short_history(spark):
    s = hourly(spark, [10, 20, 30, 40])
    rows = only(B.seasonal_naive(s, H=5, m=2)).orderBy("step").collect()
    assert [r.yhat for r in rows] == [30, 40, 30, 40, 30]
    assert rows[0].ts == UTC_2026 + dt.timedelta(hours=4)


def test_walk_forward_folds_layout(spark):
    s = hourly(spark, list(range(240)), start=BERLIN_2026)
    folds = only(walk_forward_folds(s, FoldSpec(H=24, win_days=3, eval_days=2))).orderBy("cutoff").collect()
    assert len(folds) == 2
    assert [f.train_rows for f in folds] == [72, 72]
    assert [f.test_rows for f in folds] == [24, 24]
    assert [f.cutoff for f in folds] == [dt.datetime(2026, 1, 8, 22), dt.datetime(2026, 1, 9, 22)]


def test_score_with_baseline(spark):
    rows = [("g", 100.0, 110.0, 90.0, None, None, None), ("g", 120.0, 115.0, 100.0, None, None, None), ("g", 140.0, 130.0, 120.0, None, None, None)]
    r = _scored(spark, rows)
    assert r.valid and r.points_compared == 3
    assert r.MAE == pytest.approx(25 / 3)
    assert r.MAE_base == pytest.approx(50 / 3)
    assert r.gain == pytest.approx(50.0)


def test_coverage_gate_invalidates(spark):
    rows = [("g", 1.0, 1.0, None, None, None, None)] + [("g", None, float(v), None, None, None, None) for v in (2, 3, 4)]
    r = _scored(spark, rows)
    assert not r.valid
    assert r.MAE is None
    assert r.coverage_pct == pytest.approx(25.0)


def test_interval_metrics(spark):
    lo, hi = [5, 15, 35, 35], [15, 25, 45, 45]
    rows = [("g", float(v), float(v), None, float(a), float(b), None) for v, a, b in zip([10, 20, 30, 40], lo, hi)]
    r = _scored(spark, rows, nominal=0.75)
    assert r.PI_coverage_pct == pytest.approx(75.0)
    assert r.PI_mean_width == pytest.approx(10.0)
    assert r.PI_calibration_error_pct == pytest.approx(0.0)


def test_summary_uses_valid_rows_only(spark):
    df = spark.createDataFrame([("a", True, 10.0), ("a", False, None)], "series_id string, valid boolean, MAE double")
    r = summarize_scores(df, ["series_id"], ["MAE"]).first()
    assert r.folds == 1 and r.MAE == 10.0


def test_shift_load_conserves_a_full_day(spark):
    start = dt.datetime(2026, 1, 1, 23, 0)  # local midnight of 2 January
    s = hourly(spark, [100.0] * 24, start=start)
    out = only(sc.shift_load(s, 0.1, (18, 19), (2, 3))).orderBy("ts").collect()
    assert sum(r.y_scenario for r in out) == pytest.approx(2400.0)
    assert out[18].y_scenario == pytest.approx(90.0)
    assert out[2].y_scenario == pytest.approx(110.0)


def test_holiday_and_weekend_factors(spark):
    s = hourly(spark, [100.0] * 24, start=BERLIN_2026)
    out = only(sc.scale_holiday_weekend(s, 0.9, 0.95)).collect()
    assert all(r.y_scenario == pytest.approx(90.0) for r in out)


def test_weekend_holiday_gets_both_factors(spark):
    # 1 January 2028 is a Saturday
    s = hourly(spark, [100.0] * 24, start=dt.datetime(2027, 12, 31, 23, 0))
    out = only(sc.scale_holiday_weekend(s, 0.9, 0.95)).collect()
    assert all(r.y_scenario == pytest.approx(85.5) for r in out)


def test_event_days(spark):
    s = hourly(spark, [100.0] * 48, start=BERLIN_2026)
    out = only(sc.event_days(s, ["2026-01-02"], 1.2)).orderBy("ts").collect()
    assert [r.y_scenario for r in out] == [100.0] * 24 + [pytest.approx(120.0)] * 24


def test_temperature_adjustment(spark):
    s = hourly(spark, [100.0, 200.0])
    out = only(sc.temp_adjust(s, 2.0, 0.01)).orderBy("ts").collect()
    assert [r.y_scenario for r in out] == [pytest.approx(102.0), pytest.approx(204.0)]


def test_additive_temperature_uses_series_mean(spark):
    s = hourly(spark, [100.0, 200.0])
    out = only(sc.temp_adjust(s, 2.0, 0.01, mode="additive")).orderBy("ts").collect()
    assert [r.y_scenario for r in out] == [pytest.approx(103.0), pytest.approx(203.0)]


def test_easter_2025(spark):
    assert spark.range(1).select(easter_sunday(F.lit(2025))).first()[0] == dt.date(2025, 4, 20)


def test_naive_and_drift(spark):
    s = hourly(spark, [1.0, 2.0, 4.0])
    naive = only(B.naive_forecast(s, H=2)).orderBy("step").collect()
    drift = only(B.drift_forecast(s, H=2)).orderBy("step").collect()
    assert [r.yhat for r in naive] == [4.0, 4.0]
    assert [r.yhat for r in drift] == [pytest.approx(5.5), pytest.approx(7.0)]


def test_presets_chain_the_single_transforms(spark):
    start = dt.datetime(2025, 12, 23, 23, 0)  # local midnight of 24 December 2025
    values = [100.0 + (i % 24) for i in range(24 * 5)]
    values[30] = None
    s = hourly(spark, values, start=start)
    presets = spark.createDataFrame(
        [
            ("none", None, None, None, None, None, None, None, None, None, None, None, None, None, None),
            ("all", 0.9, 0.95, 0.1, [18, 19], [2, 3], -5.0, 0.015, "additive", -0.02, dt.date(2025, 12, 25),
             [dt.date(2025, 12, 27)], 0.8, 500.0, 300.0),
        ],
        "preset string, hol_mult double, weekend_mult double, shift_frac double, src_hours array<int>, "
        "dst_hours array<int>, delta_c double, k_perc_per_c double, temp_mode string, annual_rate double, "
        "efficiency_start date, event_dates array<date>, event_mult double, pv_mw double, wind_mw double",
    ).withColumn("wind_cf", F.lit(None).cast("double"))
    got = {(r.preset, r.series_id, r.ts): r.y_scenario for r in sc.apply_presets(s, presets).collect()}
    step = sc.scale_holiday_weekend(s, 0.9, 0.95, "y", "v1")
    step = sc.shift_load(step, 0.1, (18, 19), (2, 3), value="v1", out="v2")
    step = sc.temp_adjust(step, -5.0, 0.015, "additive", value="v2", out="v3")
    step = sc.efficiency_trend(step, -0.02, "2025-12-25", value="v3", out="v4")
    step = sc.event_days(step, ["2025-12-27"], 0.8, value="v4", out="v5")
    step = sc.net_load(step, 500.0, 300.0, 0.35, value="v5", out="v6")
    for r in step.collect():
        assert got[("none", r.series_id, r.ts)] == r.y
        a = got[("all", r.series_id, r.ts)]
        assert (a is None and r.v6 is None) or a == pytest.approx(r.v6)


def test_prior_year_window_maps_29_february(spark):
    from voltline.operators.series import prior_year_window

    start = dt.datetime(2023, 2, 26, 23, 0)  # local midnight of 27 February 2023
    s = hourly(spark, [1.0] * (24 * 372), start=start)
    out = only(prior_year_window(s, "2024-02-29", "2024-02-28"))
    counts = {r.period: r.n for r in out.groupBy("period").agg(F.count("*").alias("n")).collect()}
    assert counts == {"current": 48, "prior": 24}
    prior_days = {r[0] for r in out.where("period = 'prior'").select(F.to_date(F.from_utc_timestamp("ts", "Europe/Berlin"))).collect()}
    assert prior_days == {dt.date(2023, 2, 28)}


def test_prior_year_window_overlapping_ranges_keep_both_tags(spark):
    from voltline.operators.series import prior_year_window

    s = hourly(spark, [1.0] * (24 * 800), start=dt.datetime(2023, 12, 31, 23, 0))
    out = only(prior_year_window(s))
    n = out.groupBy("period").count().collect()
    got = {r.period: r["count"] for r in n}
    assert got["current"] == 24 * 800
    assert got["prior"] > 0
