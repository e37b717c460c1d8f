"""What-if jobs over the hourly series and the stored scenario presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltline.operators import scenarios as sc
from voltline.operators import series as S
from voltline.plans.series_jobs import load_hourly_series
from voltline.session import cut_lineage
from voltline.sources.tables import read_table

KEY = "series_id"
OUT = [KEY, "ts", "y", "y_scenario"]


def scale_holiday_weekend(spark: SparkSession, data_dir: str, hol_mult: float = 0.9, weekend_mult: float = 0.95) -> DataFrame:
    return sc.scale_holiday_weekend(load_hourly_series(spark, data_dir), hol_mult, weekend_mult).select(*OUT)


def shift_load(spark: SparkSession, data_dir: str, frac: float = 0.1, src_hours=(18, 19, 20, 21), dst_hours=(2, 3, 4, 5)) -> DataFrame:
    return sc.shift_load(load_hourly_series(spark, data_dir), frac, src_hours, dst_hours).select(*OUT)


def temp_adjust(
    spark: SparkSession, data_dir: str, delta_c: float = 0.0, k_perc_per_c: float = 0.015, mode: str = "multiplicative"
) -> DataFrame:
    return sc.temp_adjust(load_hourly_series(spark, data_dir), delta_c, k_perc_per_c, mode).select(*OUT)


def synthetic_pv(spark: SparkSession, data_dir: str, capacity_mw: float = 1000.0) -> DataFrame:
    return sc.synthetic_pv(load_hourly_series(spark, data_dir), capacity_mw).select(KEY, "ts", "pv_mw")


def synthetic_wind(spark: SparkSession, data_dir: str, capacity_mw: float = 1000.0, capacity_factor: float = 0.35) -> DataFrame:
    return sc.synthetic_wind(load_hourly_series(spark, data_dir), capacity_mw, capacity_factor).select(KEY, "ts", "wind_mw")


def efficiency_trend(spark: SparkSession, data_dir: str, annual_rate: float = -0.01, start=None) -> DataFrame:
    return sc.efficiency_trend(load_hourly_series(spark, data_dir), annual_rate, start).select(*OUT)


def event_days(spark: SparkSession, data_dir: str, dates=(), mult: float = 0.9) -> DataFrame:
    return sc.event_days(load_hourly_series(spark, data_dir), dates, mult).select(*OUT)


def net_load(spark: SparkSession, data_dir: str, pv_mw: float = 0.0, wind_mw: float = 0.0) -> DataFrame:
    return sc.net_load(load_hourly_series(spark, data_dir), pv_mw, wind_mw).select(*OUT)


def apply_scenarios(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    # Stored once, as both its series and its rows are read.
    series = cut_lineage(S.filter_local_dates(load_hourly_series(spark, data_dir), date_from, date_to))
    return sc.apply_presets(series, read_table(spark, data_dir, "scenario_presets"))


def scenario_impact(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    return sc.scenario_impact(apply_scenarios(spark, data_dir, date_from, date_to))


def special_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multipliers for special days, estimated from each series' history."""
    return sc.special_day_factors(load_hourly_series(spark, data_dir), read_table(spark, data_dir, "special_days"))
