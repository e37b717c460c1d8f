"""Odd texts in stores, revised and replayed data, stored forests and series too short for a backtest."""

import datetime as dt

from pyspark.sql import functions as F

from voltline.functions.holidays import easter_date, is_public_holiday
from voltline.plans.ingest_jobs import select_blocks
from voltline.plans.series_jobs import hourly_load_series
from voltline.plans.stream_jobs import stream_hourly_load
from voltline.sources.feeds import parse_blocks, unparseable_blocks
from voltline.sources.runs import RUN_NAME_PATTERN, parse_int_list, parse_step_time
from voltline.streaming.hourly_stream import READING_SCHEMA, merge_batch

AT = dt.datetime(2025, 1, 1, 5)


def _readings(spark):
    rows = [("a", AT + dt.timedelta(hours=h), float(h), "PT60M", AT, None, None) for h in range(4)]
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_unreadable_order_and_run_name(spark):
    rows = spark.createDataFrame([("[1,0,0]",), ("[99999999999,0,0]",), ("[]",)], "t string")
    assert [r[0] for r in rows.select(parse_int_list("t", 3)).collect()] == [[1, 0, 0], None, [None] * 3]
    names = spark.createDataFrame([("2025-01-01_0800.csv",), ("2025-01-01_0800.csv\n",)], "n string")
    assert [r[0] for r in names.select(names.n.rlike(RUN_NAME_PATTERN)).collect()] == [True, False]


def test_stream_reads_a_table_of_many_files(spark, tmp_path):
    _readings(spark).repartition(3).write.parquet(str(tmp_path / "in/load_readings.parquet"))
    assert stream_hourly_load(spark, str(tmp_path / "in"), str(tmp_path / "state")).count() == 4


def test_replayed_batch_writes_its_hours(spark, tmp_path):
    readings = str(tmp_path / "readings")
    merge_batch(_readings(spark), readings, str(tmp_path / "lost"))
    merge_batch(_readings(spark), readings, str(tmp_path / "hourly"))
    assert spark.read.parquet(str(tmp_path / "hourly")).count() == 4


def test_range_with_only_an_end_starts_a_year_before_it(spark, tmp_path):
    starts = [int(dt.datetime(y, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) for y in (2022, 2023, 2024, 2025)]
    spark.createDataFrame([("f", "r", "hour", AT, starts)], "filter_id string, region string, resolution string, fetched_at timestamp, timestamps array<bigint>").write.parquet(str(tmp_path / "feed_index.parquet"))
    found = select_blocks(spark, str(tmp_path), end=dt.datetime(2024, 1, 1)).collect()
    assert {r.block_start_ms for r in found} == set(starts[:2])


def test_step_times_with_short_offsets_and_without_dates(spark):
    texts = ["2026-01-01 19:00:00+01", "2026-01-01 19:00:00+0100", "2026-01-01T19:00:00+01:00", "2026-01-01 18:00:00Z", "2026-01-01 18:00:00", "10:00:00+01:00", "10:00:00", "soon"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(parse_step_time("t").cast("string")).collect()]
    assert got == ["2026-01-01 18:00:00"] * 5 + [None] * 3


def test_payloads_must_be_one_object_with_numbers(spark):
    payloads = ['{"series": [[1000, 2.5], [2000, null]]}', '{"series": [[1000, 2.5]]} junk', '{"series": [[1000, 1]]} {"series": []}', '{"series": [[1000, "NaN"]]}', '{"series": [[1000, 1]]}, {}']
    schema = "landing_id long, filter_id string, region string, resolution string, block_start_ms long, landed_at timestamp, payload string"
    blocks = spark.createDataFrame([(i, "f", "r", "hour", 0, AT, p) for i, p in enumerate(payloads)], schema)
    assert [(r.landing_id, r.value) for r in parse_blocks(blocks).collect()] == [(0, 2.5), (0, None)]
    assert {r.landing_id for r in unparseable_blocks(blocks).collect()} == {1, 2, 3, 4}


def test_movable_holidays_outside_the_lookup_years(spark):
    years = [1500, 1583, 2024, 2400, 2401, 2999]
    days = spark.createDataFrame([(easter_date(y) + dt.timedelta(days=1),) for y in years], "d date")
    assert all(r[0] for r in days.select(is_public_holiday(F.col("d"))).collect())
