"""Series preparation: from landed readings to the clean hourly series, and the basic
windows, filters and summaries over it.

Scale notes
-----------
* Raw readings are the only input whose size per series is unbounded (sub-second meters, a hot
  series with a large share of all rows).  They are shuffled once, on ``(series_id, hour)``,
  which spreads even a hot series over all tasks; the latest version per reading and the hourly
  mean are then computed inside that partitioning without another exchange.
* After that, a series has at most one row per hour of its span, so windows partitioned by
  ``series_id`` are bounded by the time span, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.session import cut_lineage

KEY = "series_id"


def _nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def dedupe_last(readings: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``(key, ts)``: the version with the greatest ``published_at``.

    The winner's value is kept even when it is null (a revision to "no value"); exact repeated
    rows share ``published_at`` and count once.  ``versions`` counts distinct publications.
    """
    return (
        readings.select(key, "ts", _nan_to_null(F.col("value")).alias("value"), "published_at")
        .groupBy(key, "ts")
        .agg(
            F.max_by("value", "published_at").alias("value"),
            F.max("published_at").alias("published_at"),
            F.size(F.collect_set("published_at")).cast("long").alias("versions"),
        )
    )


def hourly_stats(readings: DataFrame, key: str = KEY, partitions: int | None = None) -> DataFrame:
    """Latest version per reading, then per UTC hour: mean, value and reading counts.

    Columns: key, ts (hour start), y, n_values, n_readings, n_raw (landed rows incl. repeats).
    One exchange on ``(key, hour)``; both aggregations run inside it.  A task keeps its readings in memory,
    so a fixed, larger number of ``partitions`` lets it hold less.
    """
    base = readings.select(
        key,
        "ts",
        _nan_to_null(F.col("value")).alias("value"),
        "published_at",
        F.date_trunc("hour", F.col("ts")).alias("hour"),
    ).repartition(*([partitions] if partitions else []), key, "hour")
    kept = base.groupBy(key, "hour", "ts").agg(
        F.max_by("value", "published_at").alias("value"),
        F.count(F.lit(1)).alias("n_raw"),
    )
    return kept.groupBy(key, "hour").agg(
        F.avg("value").alias("y"),
        F.count("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("n_raw").alias("n_raw"),
    ).withColumnRenamed("hour", "ts")


def resample_hourly(readings: DataFrame, key: str = KEY) -> DataFrame:
    """Left-labelled UTC hourly means of the latest readings (hours with readings only)."""
    return hourly_stats(readings, key).select(key, "ts", "y", "n_values", "n_readings")


def _grid(hourly: DataFrame, key: str, trim: bool, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    w = Window.partitionBy(key).orderBy("ts")
    whole = Window.partitionBy(key)
    nxt = F.lead("ts").over(w)
    hours = F.sequence(
        F.col("ts"), F.coalesce(tc.plus_hours(nxt, -1), F.col("ts")), tc.one_hour()
    )
    df = hourly.select(
        key,
        "ts",
        "y",
        *extra,
        hours.alias("_hours"),
        F.max(F.when(F.col("y").isNotNull(), F.col("ts"))).over(whole).alias("_last_valid"),
    )
    out = df.select(
        key,
        F.explode("_hours").alias("_h"),
        "ts",
        "y",
        "_last_valid",
        *extra,
    )
    if trim:
        out = out.where(F.col("_last_valid").isNull() | (F.col("_h") <= F.col("_last_valid")))
    is_data = F.col("_h") == F.col("ts")
    return out.select(
        key,
        F.col("_h").alias("ts"),
        F.when(is_data, F.col("y")).alias("y"),
        (~is_data).alias("is_gap"),
        *[F.when(is_data, F.col(c)).alias(c) for c in extra],
    )


def fill_grid(hourly: DataFrame, key: str = KEY) -> DataFrame:
    """Every hour from each series' first to last hour; ``is_gap`` marks hours without readings."""
    return _grid(hourly, key, trim=False)


def hourly_series_from_hourly(hourly: DataFrame, key: str = KEY) -> DataFrame:
    return _grid(hourly, key, trim=True).select(key, "ts", "y")


def hourly_series(readings: DataFrame, key: str = KEY) -> DataFrame:
    """The clean hourly model series: latest versions, hourly means, full grid, trailing nulls
    after the last value dropped (an all-null series keeps its grid)."""
    return hourly_series_from_hourly(hourly_stats(readings, key), key)


SLACK_HOURS = 24 * 14


def recent_hours(readings: DataFrame, hours: int, key: str = KEY) -> DataFrame:
    """The hourly series, forward-filled, from ``hours`` or more before each series' last hour.

    Readings are cut by one instant for all series, a filter that the scan can use to skip files and
    days.  It lies ``hours`` and some slack before the time at which half of the series end.  A series
    that ends earlier, or whose latest values were withdrawn, is built from all of its readings.  Two
    columns of the readings are scanned in full, without a shuffle, for the series' first readings.
    The result is stored in the checkpoint folder.
    """
    known = F.when(F.col("value").isNotNull(), F.col("ts"))
    spans = cut_lineage(readings.groupBy(key).agg(F.min("ts").alias("first"), F.max(known).alias("last")))
    usual, n_series = spans.agg(F.percentile_approx("last", 0.5), F.count(F.lit(1))).first()
    if usual is None:
        return cut_lineage(forward_fill(hourly_series(readings, key), key))
    cut = usual.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=hours + SLACK_HOURS)
    begin, enough = tc.ts_literal(cut + dt.timedelta(hours=1)), tc.ts_literal(cut + dt.timedelta(hours=hours))
    recent = hourly_stats(readings.where(F.col("ts") >= begin), key).select(key, "ts", "y")
    # A null at the cut makes the grid of a series start there if the series is older.
    begun = spans.where(F.col("first") < begin).select(key, tc.ts_literal(cut).alias("ts"), F.lit(None).cast("double").alias("y"))
    series = cut_lineage(forward_fill(hourly_series_from_hourly(recent.unionByName(begun), key), key))
    whole = series.where("y is not null").groupBy(key).agg(F.max("ts").alias("end")).where(F.col("end") >= enough).select(key)
    if whole.count() == n_series:
        return series
    others = cut_lineage(spans.join(whole, key, "left_anti").select(key))
    rest = forward_fill(hourly_series(readings.join(others, key, "left_semi"), key), key)
    return cut_lineage(series.join(others, key, "left_anti").unionByName(rest))


def model_series(readings: DataFrame, key: str = KEY) -> DataFrame:
    """Series as a model reads it: the latest version per timestamp on an hourly grid, with no
    averaging and no filling.  Only readings stamped on the hour lie on the grid; hours without
    one are null rows between the first and last on-the-hour reading."""
    latest = dedupe_last(readings, key)
    on_hour = latest.where(F.col("ts") == F.date_trunc("hour", F.col("ts")))
    return _grid(on_hour.select(key, "ts", F.col("value").alias("y")), key, trim=False).select(key, "ts", "y")


def trim_trailing_nulls(grid: DataFrame, key: str = KEY) -> DataFrame:
    """Per series: last hour with a value, number of grid hours after it, and the grid end."""
    agg = grid.groupBy(key).agg(
        F.max(F.when(F.col("y").isNotNull(), F.col("ts"))).alias("last_valid_ts"),
        F.max("ts").alias("grid_end"),
    )
    return agg.select(
        key,
        "last_valid_ts",
        F.coalesce(tc.hours_between("grid_end", "last_valid_ts").cast("long"), F.lit(0).cast("long")).alias(
            "trailing_null_hours"
        ),
        "grid_end",
    )


def filter_time_range(series: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= ts <= end`` (instants)."""
    return series.where((F.col("ts") >= tc.ts_literal(start)) & (F.col("ts") <= tc.ts_literal(end)))


def forward_fill(series: DataFrame, key: str = KEY, value: str = "y") -> DataFrame:
    """``y_filled`` = latest non-null value at or before ``ts``; ``source_ts`` = its hour."""
    w = Window.partitionBy(key).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("y_filled", F.last(value, ignorenulls=True).over(w)).withColumn(
        "source_ts", F.last(F.when(F.col(value).isNotNull(), F.col("ts")), ignorenulls=True).over(w)
    )


def repaired_series(series: DataFrame, max_dev: float = 0.4, weeks: int = 8, key: str = KEY) -> DataFrame:
    """Gaps and implausible hours replaced by the usual load of that weekday and hour.

    ``usual`` is the median of the original values at the same hour of the ``weeks`` weeks before.  A
    value further from it than ``max_dev`` times its size is an ``outlier``, a null a ``gap``; both take
    the usual value, where there is one.  Later hours never change an earlier one's repair."""
    w = Window.partitionBy(key).orderBy("ts")
    past = F.array_sort(F.filter(F.array(*[F.lag("y", 168 * k).over(w) for k in range(1, weeks + 1)]), lambda v: v.isNotNull()))
    rows = series.select(key, "ts", "y", past.alias("_past"))
    n = F.size("_past")
    middle = (F.get("_past", F.floor((n - 1) / 2).cast("int")) + F.get("_past", F.floor(n / 2).cast("int"))) / 2
    far = F.abs(F.col("y") - F.col("usual")) > F.lit(float(max_dev)) * F.abs("usual")
    status = F.when(F.col("y").isNull(), "gap").when(far, "outlier").otherwise("ok")
    rows = rows.select(key, "ts", "y", middle.alias("usual")).withColumn("status", status)
    return rows.withColumn("y_repaired", F.when(F.col("status") == "ok", F.col("y")).otherwise(F.col("usual")))


def to_local(series: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Adds the wall-clock time and UTC offset; ``ts`` stays, as autumn wall times repeat."""
    return series.withColumn("local_ts", tc.local_wall("ts", tz)).withColumn(
        "utc_offset_minutes", tc.utc_offset_minutes("ts", tz)
    )


def training_window(series: DataFrame, win_days: int = 90, key: str = KEY) -> DataFrame:
    """Last ``24 * win_days`` grid hours up to each series' last hour, forward-filled inside the
    window only (values before the window never leak in)."""
    whole = Window.partitionBy(key)
    t_end = F.max("ts").over(whole)
    cut = series.withColumn("_T", t_end).where(
        F.col("ts") > tc.plus_hours(F.col("_T"), -24 * int(win_days))
    )
    w = Window.partitionBy(key).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return cut.select(key, "ts", F.last("y", ignorenulls=True).over(w).alias("y"))


def _date_bounds(date_from, date_to):
    lo, hi = tc.to_date_param(date_from), tc.to_date_param(date_to)
    if lo is None and hi is None:
        return None, None
    if lo is None:
        lo = hi
    if hi is None:
        hi = lo
    if hi < lo:
        lo, hi = hi, lo
    return lo, hi


def local_date_range_instants(date_from, date_to, tz: str = tc.DEFAULT_TZ):
    """Instant bounds ``[start, end)`` of an inclusive local date range (None when open)."""
    import datetime as _dt

    lo, hi = _date_bounds(date_from, date_to)
    if lo is None:
        return None, None
    start = tc.local_wall_to_utc(lo, tz)
    end = tc.local_wall_to_utc(hi + _dt.timedelta(days=1), tz)
    return start, end


def filter_local_dates(series: DataFrame, date_from=None, date_to=None, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Rows whose local civil date lies in the inclusive range.  Reversed bounds are swapped, a
    single bound means one day, no bound means everything.  The bounds become instants, so the
    filter is a plain range on ``ts``."""
    start, end = local_date_range_instants(date_from, date_to, tz)
    if start is None:
        return series
    return series.where((F.col("ts") >= tc.ts_literal(start)) & (F.col("ts") < tc.ts_literal(end)))


def prior_year_window(series: DataFrame, date_from=None, date_to=None, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Rows of the range tagged ``current`` and rows of the same range one calendar year
    earlier (29 February maps to 28 February) tagged ``prior``.  Without a range, each series'
    whole span of local dates is current.  One pass: every row is exploded into the periods it
    belongs to (both when the ranges overlap)."""
    d = tc.local_date("ts", tz)
    lo, hi = _date_bounds(date_from, date_to)
    if lo is None:
        whole = Window.partitionBy(KEY)
        spans = series.withColumn("_d", d)
        lo_c, hi_c = F.min("_d").over(whole), F.max("_d").over(whole)
        spans = spans.withColumn("_lo", lo_c).withColumn("_hi", hi_c)
        cur = F.lit(True)
        pri = (F.col("_d") >= F.add_months("_lo", -12)) & (F.col("_d") <= F.add_months("_hi", -12))
    else:
        plo, phi = tc.minus_calendar_years(lo), tc.minus_calendar_years(hi)
        spans = series.withColumn("_d", d)
        cur = F.col("_d").between(F.lit(lo), F.lit(hi))
        pri = F.col("_d").between(F.lit(plo), F.lit(phi))
    periods = F.filter(
        F.array(F.when(cur, F.lit("current")), F.when(pri, F.lit("prior"))), lambda x: x.isNotNull()
    )
    return spans.select(F.explode(periods).alias("period"), *series.columns)


def latest_rows(series: DataFrame, n: int = 72, key: str = KEY) -> DataFrame:
    """Newest ``n`` hours per series, ``pos`` 1 = oldest kept."""
    newest = Window.partitionBy(key).orderBy(F.col("ts").desc())
    kept = series.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= int(n))
    whole = Window.partitionBy(key)
    return kept.select(
        key,
        (F.count(F.lit(1)).over(whole) - F.col("_rn") + 1).cast("int").alias("pos"),
        "ts",
        "y",
    )


def series_summary(series: DataFrame, key: str = KEY) -> DataFrame:
    return series.groupBy(key).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("y", "ts").alias("last_value"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("y").isNull()).alias("null_hours"),
    )
