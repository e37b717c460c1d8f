"""Sources and sinks: feeds, the series table, the hourly stream, run names and the log."""

import datetime as dt
import json
import os
import tempfile


from pyspark.sql import Window
from pyspark.sql import functions as F


from tests.helpers import hourly
from voltline.operators import series as S
from voltline.plans import ingest_jobs
from voltline.sources import feeds as fd
from voltline.sources import models as md
from voltline.sources import runs as rs
from voltline.streaming.hourly_stream import hourly_table, start_hourly_stream


def _ms(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_ingest_one_block_in_local_range(spark):
    block = dt.datetime(2025, 12, 31, 0, 0)
    pairs = [[_ms(dt.datetime(2025, 12, 31, 23, 0)) + i * 3_600_000, v] for i, v in enumerate([10.0, 20.0, 30.0])]
    d = tempfile.mkdtemp(prefix="voltline-ingest-")
    spark.createDataFrame(
        [("410", "DE", "hour", dt.datetime(2026, 1, 2), [_ms(block)])],
        "filter_id string, region string, resolution string, fetched_at timestamp, timestamps array<bigint>",
    ).write.parquet(os.path.join(d, "feed_index.parquet"))
    spark.createDataFrame(
        [
            (1, "410", "DE", "hour", _ms(block), dt.datetime(2026, 1, 1, 3), json.dumps({"series": pairs})),
            # made-up truncated payload for the test
            (2, "410", "DE", "hour", _ms(block), dt.datetime(2026, 1, 1, 4), '{"series": [[1767222000000, 5.0'),
        ],
        "landing_id long, filter_id string, region string, resolution string, block_start_ms long, landed_at timestamp, payload string",
    ).write.parquet(os.path.join(d, "feed_blocks.parquet"))
    out = ingest_jobs.ingest_load_series(
        spark, d, as_of="2026-01-02 00:00:00", start="2026-01-01 00:00", end="2026-01-01 02:00"
    ).orderBy("ts").collect()
    assert [r.y for r in out] == [10.0, 20.0, 30.0]
    assert [r.ts for r in out] == [dt.datetime(2025, 12, 31, 23) + dt.timedelta(hours=i) for i in range(3)]
    assert out[0].series_id == "410_DE_hour"
    bad = ingest_jobs.unparseable_blocks(spark, d).collect()
    assert [r.landing_id for r in bad] == [2]


def test_later_landing_wins_even_when_null(spark):
    t = _ms(dt.datetime(2026, 1, 1, 0))
    blocks = spark.createDataFrame(
        [
            (1, "1", "R", "quarterhour", t, json.dumps({"series": [[t, 1.0], [t + 900_000, 3.0]]})),
            (2, "1", "R", "quarterhour", t, json.dumps({"series": [[t, None], [t + 900_000, 5.0]], "extra": 1})),
            (3, "1", "R", "quarterhour", t, json.dumps({"series": []})),
        ],
        "landing_id long, filter_id string, region string, resolution string, block_start_ms long, payload string",
    )
    pairs = fd.parse_blocks(blocks)
    assert pairs.count() == 4
    readings = pairs.select(F.lit("k").alias("series_id"), "ts", "value", F.col("landing_id").alias("published_at"))
    row = S.resample_hourly(readings).first()
    assert row.y == 5.0 and row.n_values == 1 and row.n_readings == 2


def test_stream_matches_batch_in_any_arrival_order_and_resumes(spark, small_dir):
    readings = spark.read.parquet(os.path.join(small_dir, "load_readings.parquet"))
    src = tempfile.mkdtemp(prefix="voltline-landing-")
    state = tempfile.mkdtemp(prefix="voltline-stream-")
    # land the readings as several files in publication order
    ordered = readings.withColumn("_part", F.ntile(4).over(Window.orderBy("published_at")))
    for p in range(1, 5):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(src, f"batch={p}"))
    q = start_hourly_stream(spark, src, state, files_per_trigger=1)
    q.awaitTermination()
    expected = S.resample_hourly(readings)
    got = hourly_table(spark, state)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 or _close(got, expected)
    # restart on the same state: nothing is counted twice
    q = start_hourly_stream(spark, src, state, files_per_trigger=1)
    q.awaitTermination()
    assert hourly_table(spark, state).count() == expected.count()


def _close(a, b):
    j = a.alias("a").join(b.alias("b"), ["series_id", "ts"])
    bad = j.where(
        (F.abs(F.coalesce(F.col("a.y"), F.lit(0.0)) - F.coalesce(F.col("b.y"), F.lit(0.0))) > 1e-9)
        | (F.col("a.n_values") != F.col("b.n_values"))
        | (F.col("a.n_readings") != F.col("b.n_readings"))
    )
    return bad.count() == 0


def test_run_names(spark):
    names = ["2026-01-24_2132.csv", "2026-01-24_2132.meta.json", "forecast_latest.csv", "2026-02-30_1000.csv", " 2026-01-24_2132.csv", "2026-01-24_2132 (copy).csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.file_name: r for r in rs.parse_issue_id(df).collect()}
    assert got["2026-01-24_2132.csv"].kind == "csv"
    assert got["2026-01-24_2132.csv"].issue_local == dt.datetime(2026, 1, 24, 21, 32)
    assert got["2026-01-24_2132.csv"].issue_ts == dt.datetime(2026, 1, 24, 20, 32)
    assert got["2026-01-24_2132.meta.json"].kind == "meta"
    for bad in names[2:]:
        assert got[bad].kind is None and got[bad].issue_ts is None


def test_step_times_with_and_without_offset(spark):
    df = spark.createDataFrame([("2026-01-10 19:00:00+01:00",), ("2026-01-10 19:00:00",), ("junk",)], "t string")
    got = [r[0] for r in df.select(rs.parse_step_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 1, 10, 18, 0), dt.datetime(2026, 1, 10, 19, 0), None]


def test_order_text(spark):
    df = spark.createDataFrame([("[1, 0, 0]",), ("(1,0,0)",), ("[1, 0]",), ("bad",), (None,)], "o string")
    rows = df.select(rs.tuple_text(rs.parse_int_list(F.col("o"), 3), 3).alias("t")).collect()
    assert [r.t for r in rows] == ["(1,0,0)", "(1,0,0)", "(1,0,None)", None, None]


def test_spec_fingerprint_known_value(spark):
    df = spark.createDataFrame(
        [(2, dt.datetime(2025, 9, 26, 15, 23, 52), [1, 0, 0], [0, 1, 0, 168], 90)],
        "k_exog int, last_refit timestamp, order array<int>, seasonal_order array<int>, win_days int",
    )
    text = md.spec_text(F.col("k_exog"), F.col("last_refit"), F.col("order"), F.col("seasonal_order"), F.col("win_days"))
    row = df.select(text.alias("t"), md.fingerprint(text).alias("h")).first()
    assert row.t == '{"k_exog": 2, "last_refit": "2025-09-26 15:23:52", "order": [1, 0, 0], "seasonal_order": [0, 1, 0, 168], "win_days": 90}'
    assert row.h == "79f92e6e9b4d"


def test_retention_keeps_newest_issue_dates(spark):
    runs = spark.createDataFrame(
        [("a", "x1", dt.date(2026, 1, 1)), ("a", "x2", dt.date(2026, 1, 2)), ("a", "x3", dt.date(2026, 1, 2)), ("a", "x4", dt.date(2026, 1, 3))],
        "series_id string, file_name string, issue_date date",
    )
    keep = {r.file_name: r.keep for r in rs.retain_runs(runs, 2).collect()}
    assert keep == {"x1": False, "x2": True, "x3": True, "x4": True}
    assert all(r.keep for r in rs.retain_runs(runs, 0).where("file_name = 'x4'").collect())
