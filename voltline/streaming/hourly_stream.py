"""Continuous hourly load from a stream of landed readings (Structured Streaming).

Each micro-batch is merged into two keyed tables with idempotent upserts:

* ``readings``: the latest published version per ``(series_id, ts)``; a version only replaces
  the stored one when its ``published_at`` is newer, so late publications and revisions apply
  in any arrival order and an exact repeat changes nothing;
* ``hourly``: the hourly mean, value count and reading count of every hour touched by the
  batch, recomputed from the stored latest versions.

Progress lives in the streaming checkpoint; replaying a batch after a stop re-applies the same
upserts, which leaves the tables unchanged, so nothing is counted twice.  No watermark is set:
readings are never dropped for being late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import cut_lineage
from voltline.sources.series_store import PARTITION, _exists, upsert

KEY = "series_id"
READING_SCHEMA = (
    "series_id string, ts timestamp, value double, resolution string, published_at timestamp, "
    "block_start timestamp, quality_flag string"
)


def merge_batch(batch: DataFrame, readings_path: str, hourly_path: str) -> None:
    """Apply one batch of landed readings to the readings and hourly tables."""
    spark = batch.sparkSession
    latest = (
        batch.select(KEY, "ts", F.nanvl("value", F.lit(None).cast("double")).alias("value"), "published_at")
        .groupBy(KEY, "ts")
        .agg(F.max_by("value", "published_at").alias("value"), F.max("published_at").alias("published_at"))
    )
    # joins carry the table's day partition, so only the days a batch touches are read
    latest = latest.withColumn(PARTITION, F.to_date("ts"))
    if _exists(spark, readings_path):
        # Equal versions stay: a batch replayed after a stop must still write its hours.
        stored = spark.read.parquet(readings_path).select(
            KEY, "ts", PARTITION, F.col("value").alias("_v"), F.col("published_at").alias("_p")
        )
        latest = latest.join(stored, [KEY, "ts", PARTITION], "left").where(
            F.col("_p").isNull() | (F.col("published_at") >= F.col("_p"))
        ).drop("_v", "_p")
    # materialised: the readings table is rewritten below while these rows are still needed
    changed = cut_lineage(
        latest.withColumn("hour", F.date_trunc("hour", "ts")).select(KEY, "ts", "value", "published_at", "hour")
    )
    upsert(changed, readings_path)
    hours = changed.select(KEY, "hour", F.to_date("hour").alias(PARTITION)).distinct()
    stored = spark.read.parquet(readings_path)
    hourly = (
        stored.join(hours, [KEY, "hour", PARTITION], "left_semi")
        .groupBy(KEY, "hour")
        .agg(F.avg("value").alias("y"), F.count("value").alias("n_values"), F.count(F.lit(1)).alias("n_readings"))
        .withColumnRenamed("hour", "ts")
    )
    upsert(hourly, hourly_path)


def start_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over Parquet files landing in ``source_dir``; tables and the streaming
    checkpoint live under ``state_dir`` (shared storage on a cluster)."""
    readings_path = os.path.join(state_dir, "readings")
    hourly_path = os.path.join(state_dir, "hourly")
    reader = spark.readStream.schema(READING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, _id: merge_batch(df, readings_path, hourly_path)).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "hourly")).select(KEY, "ts", "y", "n_values", "n_readings")
