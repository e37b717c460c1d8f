"""Series cut to a window against the same hours of the whole series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.folds import FoldSpec, fold_sums, fold_table, walk_forward_folds, with_offsets
from voltline.operators.series import forward_fill, hourly_series, recent_hours

READING = "series_id string, ts timestamp, value double, published_at timestamp"
START = dt.datetime(2025, 1, 1)


def reading(sid, hour, value, minute=0, published=0):
    return sid, START + dt.timedelta(hours=hour, minutes=minute), value, START + dt.timedelta(days=300 + published)


def odd_readings(spark):
    draw = random.Random(2)
    rows = []
    for sid, first, last in (("a", 0, 2000), ("late", 1900, 2000), ("ended", 0, 700), ("gap", 0, 2000), ("b", 0, 1990)):
        rows += [reading(sid, h, draw.random(), 30 * (h % 2)) for h in range(first, last) if draw.random() < 0.9 and not (sid == "gap" and 300 < h < 1700)]
    rows += [reading("withdrawn", h, 1.0 * h) for h in range(2000)]
    rows += [reading("withdrawn", h, None, published=1) for h in range(900, 2000)]
    rows += [reading("empty", h, None) for h in range(0, 2000, 50)] + [reading("a", 1999, None, published=2)]
    return spark.createDataFrame(rows, READING)


def test_window_holds_what_the_whole_series_holds(spark):
    readings = odd_readings(spark)
    hours = 24 * 20
    whole = forward_fill(hourly_series(readings))
    recent = recent_hours(readings, hours)

    def last_hours(series):
        ends = series.groupBy("series_id").agg(F.max("ts").alias("end"))
        kept = series.join(ends, "series_id").where(F.col("ts") > tc.plus_hours("end", -hours))
        return {(r.series_id, r.ts): r.y for r in kept.collect()}

    assert last_hours(recent) == last_hours(whole)
    assert recent.where("series_id = 'a'").count() < whole.where("series_id = 'a'").count()
    spec = FoldSpec(24, 12, 8, 24)
    assert sorted(walk_forward_folds(recent, spec).collect()) == sorted(walk_forward_folds(whole, spec).collect())


def test_fold_sums_equal_a_sum_over_each_window(spark):
    series = forward_fill(hourly_series(odd_readings(spark)))
    for spec in (FoldSpec(24, 12, 8, 24), FoldSpec(5, 3, 6, 7), FoldSpec(24, 2, 1, 24)):
        grid = with_offsets(series, spec)
        o = F.col("_o")
        window = (F.ceil(o / spec.step).cast("int"), (F.ceil((o + spec.win_hours) / spec.step) - 1).cast("int"))
        found = {(r.series_id, r.k): (r.n, r.total) for r in fold_sums(grid, window, spec, {"n": F.lit(1), "total": F.hour("ts")}).collect()}
        rows = series.select("series_id", "ts").collect()
        for f in fold_table(series, spec).collect():
            held = [r.ts.hour for r in rows if r.series_id == f.series_id and f.lower < r.ts <= f.cutoff]
            assert found.get((f.series_id, f.k), (0, 0)) == (len(held), sum(held))
