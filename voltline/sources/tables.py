"""Readers for the landed tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "load_readings",
    "feed_blocks",
    "feed_index",
    "special_days",
    "scenario_presets",
    "model_specs",
    "issued_forecasts",
    "run_metrics",
    "validation_records",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings with NaN turned into NULL at the boundary."""
    df = read_table(spark, data_dir, "load_readings")
    return df.withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
