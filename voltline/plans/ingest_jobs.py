"""Ingest jobs: block selection, payload parsing and the clean hourly series of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators import series as S
from voltline.plans import DEFAULT_AS_OF
from voltline.session import configure_session
from voltline.sources import feeds as fd
from voltline.sources.series_store import upsert
from voltline.sources.tables import read_table

KEY = "series_id"


def select_blocks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    """Blocks per feed overlapping the range; ``start``/``end`` are instants; ``end`` defaults to
    ``as_of`` and ``start`` to one calendar year before ``end``."""
    configure_session(spark)
    if start is None or end is None:
        lo, hi = fd.default_range(as_of if end is None else end)
        start = lo if start is None else start
        end = hi if end is None else end
    return fd.select_blocks(read_table(spark, data_dir, "feed_index"), as_of, fd.epoch_ms(start), fd.epoch_ms(end))


def parse_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return fd.parse_blocks(read_table(spark, data_dir, "feed_blocks"))


def unparseable_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return fd.unparseable_blocks(read_table(spark, data_dir, "feed_blocks"))


def _chosen_pairs(spark, data_dir, as_of, start, end):
    configure_session(spark)
    lo, hi = fd.default_range(as_of, start, end)
    chosen = fd.select_blocks(read_table(spark, data_dir, "feed_index"), as_of, fd.epoch_ms(lo), fd.epoch_ms(hi))
    blocks = read_table(spark, data_dir, "feed_blocks").join(
        chosen.select(*fd.FEED, "block_start_ms"), fd.FEED + ["block_start_ms"], "left_semi"
    )
    return chosen, fd.parse_blocks(blocks), lo, hi


def ingest_load_series(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    start=None,
    end=None,
    series_table: str | None = None,
) -> DataFrame:
    """Clean hourly series of every feed: the latest landing of each instant wins (even when
    null), hourly means, hour grid, trailing nulls dropped, then the local range.  With
    ``series_table`` the rows are also upserted into that table."""
    _, pairs, lo, hi = _chosen_pairs(spark, data_dir, as_of, start, end)
    readings = pairs.select(
        fd.series_key(F.col("filter_id"), F.col("region"), F.col("resolution")).alias(KEY),
        "ts",
        "value",
        F.col("landing_id").alias("published_at"),
    )
    if series_table:
        # The whole grid is written, so that values withdrawn at its end are overwritten with nulls.
        grid = S.fill_grid(S.hourly_stats(readings)).select(KEY, "ts", "y")
        upsert(S.filter_time_range(grid, lo, hi), series_table)
    return S.filter_time_range(S.hourly_series(readings), lo, hi)


def ingest_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    """Problems found by ingest: feeds without a selected block, feeds without data in the
    selected blocks, and landings whose payload cannot be parsed."""
    chosen, pairs, _, _ = _chosen_pairs(spark, data_dir, as_of, start, end)
    feeds = read_table(spark, data_dir, "feed_index").select(*fd.FEED).distinct()
    key = fd.series_key(F.col("filter_id"), F.col("region"), F.col("resolution"))
    no_block = feeds.join(chosen.select(*fd.FEED).distinct(), fd.FEED, "left_anti").select(
        F.lit("no_selected_block").alias("issue"), key.alias(KEY), F.lit(None).cast("long").alias("landing_id")
    )
    no_data = chosen.select(*fd.FEED).distinct().join(pairs.select(*fd.FEED).distinct(), fd.FEED, "left_anti").select(
        F.lit("no_data").alias("issue"), key.alias(KEY), F.lit(None).cast("long").alias("landing_id")
    )
    bad = fd.unparseable_blocks(read_table(spark, data_dir, "feed_blocks")).select(
        F.lit("unparseable_payload").alias("issue"), key.alias(KEY), "landing_id"
    )
    return no_block.unionByName(no_data).unionByName(bad)


# Reference SQL (DuckDB) for the ingest jobs, over views named after the landed tables.
BLOCK_SELECTION_SQL = """
WITH starts AS (SELECT DISTINCT filter_id, region, resolution, unnest(timestamps) AS block_start_ms FROM feed_index),
blocks AS (SELECT *, coalesce(lead(block_start_ms) OVER (PARTITION BY filter_id, region, resolution
                                                          ORDER BY block_start_ms),
                              epoch_ms(TIMESTAMP '2026-01-25 00:00:00') + 7 * 86400000) AS block_end_ms
           FROM starts)
SELECT filter_id, region, resolution, block_start_ms, block_end_ms FROM blocks
WHERE block_end_ms >= epoch_ms(TIMESTAMP '2025-01-25 00:00:00')
  AND block_start_ms <= epoch_ms(TIMESTAMP '2026-01-25 00:00:00')"""

PAYLOAD_PAIRS_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.series') AS DOUBLE[][]) END AS s
           FROM feed_blocks),
ok AS (SELECT * FROM p WHERE s IS NOT NULL AND list_bool_and(list_transform(s, lambda x: len(x) = 2 AND x[1] IS NOT NULL)))
SELECT landing_id, filter_id, region, resolution, block_start_ms,
       make_timestamp(CAST(pair[1] AS BIGINT) * 1000) AS ts, pair[2] AS value
FROM (SELECT *, unnest(s) AS pair FROM ok)"""

INGEST_SQL = f"""
WITH chosen AS ({BLOCK_SELECTION_SQL}),
pairs AS ({PAYLOAD_PAIRS_SQL}),
sel AS (SELECT p.* FROM pairs p JOIN chosen c USING (filter_id, region, resolution, block_start_ms)),
latest AS (SELECT filter_id || '_' || region || '_' || resolution AS series_id, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY filter_id, region, resolution, ts ORDER BY landing_id DESC) AS rn
    FROM sel) WHERE rn = 1),
hourly AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS y FROM latest GROUP BY ALL),
bounds AS (SELECT series_id, min(ts) AS t0, max(ts) AS t1, max(ts) FILTER (WHERE y IS NOT NULL) AS tv
           FROM hourly GROUP BY ALL),
grid AS (SELECT series_id, unnest(generate_series(t0, coalesce(tv, t1), INTERVAL 1 HOUR)) AS ts FROM bounds)
SELECT g.series_id, g.ts, h.y FROM grid g LEFT JOIN hourly h USING (series_id, ts)
WHERE g.ts >= TIMESTAMP '2025-01-25 00:00:00' AND g.ts <= TIMESTAMP '2026-01-25 00:00:00'"""
