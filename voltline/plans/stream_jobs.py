"""Streaming job wrapper: run the hourly stream over the landed readings until caught up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltline.session import configure_session, scratch_path
from voltline.streaming.hourly_stream import hourly_table, start_hourly_stream


def stream_hourly_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Process every landed reading as a stream (available-now trigger) and return the
    maintained hourly table.  State lives in ``state_dir`` (default: a fresh folder under the
    session's checkpoint directory)."""
    configure_session(spark)
    state = state_dir or scratch_path(spark, "hourly-stream")
    # As a pattern, the name may stand for a single file or a folder of files.
    query = start_hourly_stream(spark, os.path.join(data_dir, "{load_readings.parquet}"), state)
    query.awaitTermination()
    return hourly_table(spark, state)
