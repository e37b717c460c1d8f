"""Landed feed blocks: block selection from the block index and parsing of the JSON payloads.

A feed is ``(filter_id, region, resolution)``; it lands one JSON block per week with a
``series`` member of ``[epoch_ms, value]`` pairs.  Parsing is ``from_json`` + ``explode`` on the
executors; nothing is fetched or looped over on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc

FEED = ["filter_id", "region", "resolution"]
PAYLOAD_SCHEMA = "struct<series: array<array<double>>>"
LAST_BLOCK_DAYS = 7


def epoch_ms(instant) -> int:
    return int(tc.python_instant(instant).timestamp() * 1000)


def default_range(as_of, start=None, end=None, tz: str = tc.DEFAULT_TZ) -> tuple[_dt.datetime, _dt.datetime]:
    """Inclusive instant range: ``end`` defaults to ``as_of``, ``start`` to one calendar year
    (local time) before ``end``.  Explicit bounds are local wall times."""
    end_i = tc.local_wall_to_utc(end, tz) if end is not None else tc.python_instant(as_of)
    if start is not None:
        return tc.local_wall_to_utc(start, tz), end_i
    wall_end = tc.utc_to_local_wall(end_i, tz)
    return tc.local_wall_to_utc(tc.minus_calendar_years(wall_end, 1), tz), end_i


def series_key(c_filter: Column, c_region: Column, c_resolution: Column) -> Column:
    return F.concat_ws("_", c_filter, c_region, c_resolution)


def select_blocks(index: DataFrame, as_of, start_ms: int, end_ms: int) -> DataFrame:
    """Index blocks overlapping ``[start_ms, end_ms]`` per feed; a block ends where the next
    distinct start begins, the last one ``7`` days after ``as_of``."""
    starts = index.select(*FEED, F.explode("timestamps").alias("block_start_ms")).distinct()
    w = Window.partitionBy(*FEED).orderBy("block_start_ms")
    last_end = epoch_ms(as_of) + LAST_BLOCK_DAYS * 86_400_000
    blocks = starts.withColumn("block_end_ms", F.coalesce(F.lead("block_start_ms").over(w), F.lit(last_end)))
    return blocks.where((F.col("block_end_ms") >= F.lit(start_ms)) & (F.col("block_start_ms") <= F.lit(end_ms))).select(
        *FEED, "block_start_ms", "block_end_ms"
    )


def _parsed(blocks: DataFrame) -> DataFrame:
    parsed = F.from_json("payload", PAYLOAD_SCHEMA, {"allowNonNumericNumbers": "false"})
    series = parsed["series"]
    # Inside brackets, text after the object is an error or a second item.
    alone = F.size(F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>")) == 1
    well_formed = (
        series.isNotNull()
        & alone
        & F.forall(series, lambda p: (F.size(p) == 2) & p[0].isNotNull())
        & F.col("payload").rlike(r'"series"\s*:')
    )
    return blocks.withColumn("_series", series).withColumn("_ok", F.coalesce(well_formed, F.lit(False)))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """One row per ``[epoch_ms, value]`` pair of every parseable payload (null values kept)."""
    p = _parsed(blocks).where(F.col("_ok"))
    return p.select(
        "landing_id", *FEED, "block_start_ms", F.explode("_series").alias("_pair")
    ).select(
        "landing_id",
        *FEED,
        "block_start_ms",
        F.timestamp_millis(F.col("_pair")[0].cast("long")).alias("ts"),
        F.col("_pair")[1].alias("value"),
    )


def unparseable_blocks(blocks: DataFrame) -> DataFrame:
    """Side output: landed blocks whose payload cannot be parsed."""
    return _parsed(blocks).where(~F.col("_ok")).select("landing_id", *FEED, "block_start_ms", "landed_at")
