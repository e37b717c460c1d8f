"""The store of issued forecast runs: file-name parsing, reading, metadata, catalogue,
retention and writing.

A run is identified by ``(series_id, file_name)`` where the name encodes the local issue
minute as ``yyyy-MM-dd_HHmm.csv``.  The store is a Parquet table partitioned by
``issue_date`` and ``file_name``: issuing a run again replaces it, and other runs of that day stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.session import cut_lineage
from voltline.sources.series_store import _exists

KEY = "series_id"
RUN_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2}_\d{4})\.(csv|meta\.json)\z"
FORECAST_COLUMNS = ["yhat", "yhat_snaive", "lo", "hi"]
META_COLUMNS = [
    "model_name",
    "model_version",
    "target",
    "feature_list",
    "k_exog",
    "train_window_days",
    "last_refit",
    "spec_sha256",
]


def issue_columns(file_name, tz: str = tc.DEFAULT_TZ) -> list[Column]:
    """``kind``, ``issue_local``, ``issue_ts``, ``issue_date`` of a run or side-record file name;
    all null unless the name is exactly ``yyyy-MM-dd_HHmm`` + ``.csv`` / ``.meta.json`` and
    names a real date and time."""
    name = tc.col(file_name)
    stem = F.regexp_extract(name, RUN_NAME_PATTERN, 1)
    ext = F.regexp_extract(name, RUN_NAME_PATTERN, 2)
    parsed = F.try_to_timestamp(F.when(stem != "", stem), F.lit("yyyy-MM-dd_HHmm"))
    local = parsed.cast("timestamp_ntz")
    ok = local.isNotNull()
    return [
        F.when(ok, F.when(ext == "csv", F.lit("csv")).otherwise(F.lit("meta"))).alias("kind"),
        F.when(ok, local).alias("issue_local"),
        F.when(ok, tc.wall_to_instant(local, tz)).alias("issue_ts"),
        F.when(ok, F.to_date(local)).alias("issue_date"),
    ]


def parse_issue_id(names: DataFrame, name_col: str = "file_name", tz: str = tc.DEFAULT_TZ) -> DataFrame:
    return names.select(F.col(name_col).alias("file_name")).distinct().select("file_name", *issue_columns("file_name", tz))


def run_file_name(issue_instant, tz: str = tc.DEFAULT_TZ) -> str:
    """``yyyy-MM-dd_HHmm.csv`` of an issue instant in local time (driver-side scalar)."""
    return tc.utc_to_local_wall(issue_instant, tz).strftime("%Y-%m-%d_%H%M") + ".csv"


def stored_runs(issued: DataFrame, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Distinct well-named csv runs per series with issue time and stored row count."""
    runs = issued.groupBy(KEY, "file_name").agg(F.count(F.lit(1)).alias("rows"))
    runs = runs.select("*", *issue_columns("file_name", tz))
    return runs.where(F.col("kind") == "csv").drop("kind")


def parse_step_time(text, naive_tz: str = "UTC") -> Column:
    """Instant of a step time given as text: an offset is honoured, naive text is taken in
    ``naive_tz``; unparseable text and times without a date give null."""
    trimmed = F.trim(tc.col(text))
    t = F.when(trimmed.rlike(r"^\d{4}-"), trimmed)
    has_offset = t.rlike(r":\d{2}(\.\d+)?\s*([+-]\d{2}(:?\d{2})?|Z)$")
    # Offsets come as +01, +0100 or +01:00; the first two are brought to the last form.
    whole_hours = F.regexp_replace(t, r"([+-]\d{2})$", "$1:00")
    aware = F.regexp_replace(whole_hours, r"([+-]\d{2})(\d{2})$", "$1:$2").try_cast("timestamp")
    naive = t.try_cast("timestamp_ntz")
    naive_instant = naive.cast("timestamp") if naive_tz == "UTC" else F.to_utc_timestamp(naive.cast("timestamp"), naive_tz)
    return F.when(has_offset, aware).otherwise(naive_instant)


def read_forecasts(issued: DataFrame, naive_tz: str = "UTC", tz: str = tc.DEFAULT_TZ, agree_on: tuple[str, ...] = ()) -> DataFrame:
    """Stored run rows with step instants; unparseable times dropped; one row per
    ``(series_id, file_name, ts)`` (values of one source row kept together).

    With ``agree_on``, instants for which a run's rows differ in these columns are left out, and
    ``first_ts`` is the run's earliest instant, whether left out or not."""
    rows = issued.select(
        KEY,
        "file_name",
        parse_step_time("ts", naive_tz).alias("_ts"),
        F.col("ts").alias("_text"),
        *[F.col(c).cast("double").alias(c) for c in FORECAST_COLUMNS],
    ).where(F.col("_ts").isNotNull())
    # several rows for one instant (a repeated wall-clock hour): keep the greatest row as a
    # whole, so the choice is deterministic and the values stay together
    greatest = F.max(F.struct(F.col("_text"), *[F.col(c) for c in FORECAST_COLUMNS])).alias("_v")
    one = rows.groupBy(KEY, "file_name", "_ts")
    if agree_on:
        one = one.agg(greatest, F.size(F.collect_set(F.struct(*agree_on))).alias("_versions"))
        one = one.withColumn("first_ts", F.min("_ts").over(Window.partitionBy(KEY, "file_name"))).where("_versions = 1")
    else:
        one = one.agg(greatest)
    issue = issue_columns("file_name", tz)[2]
    return one.select(
        KEY,
        "file_name",
        F.when(F.col("file_name").rlike(r"\.csv$"), issue).alias("issue_ts"),
        F.col("_ts").alias("ts"),
        *[F.col(f"_v.{c}").alias(c) for c in FORECAST_COLUMNS],
        *(["first_ts"] if agree_on else []),
    )


def parse_int_list(text, n: int) -> Column:
    """Integers of ``'[1, 0, 0]'`` or ``'(1,0,0)'`` (white space ignored), padded with nulls to
    ``n`` items; null when unreadable."""
    t = F.regexp_replace(tc.col(text), r"\s", "")
    readable = t.rlike(r"^[\[(]-?\d+(,-?\d+)*[\])]$") | t.rlike(r"^[\[(][\])]$")
    inner = F.regexp_replace(t, r"^[\[(]|[\])]$", "")
    items = F.when(inner == "", F.array().cast("array<int>")).otherwise(F.transform(F.split(inner, ","), lambda x: x.try_cast("int")))
    padded = F.concat(items, F.array_repeat(F.lit(None).cast("int"), F.lit(n)))
    # A number too large for an integer makes the whole text unreadable.
    return F.when(readable & F.forall(items, lambda x: x.isNotNull()), F.slice(padded, 1, n))


def tuple_text(items: Column, n: int) -> Column:
    parts = [F.coalesce(items[i].cast("string"), F.lit("None")) for i in range(n)]
    return F.when(items.isNotNull(), F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")))


def extract_run_meta(issued: DataFrame) -> DataFrame:
    """Model metadata per stored run with order texts split into numeric parts."""
    meta_cols = META_COLUMNS + ["order", "seasonal_order"]
    per_run = issued.groupBy(KEY, "file_name").agg(
        F.min_by(F.struct(*[F.col(c) for c in meta_cols]), F.col("ts")).alias("_m")
    )
    o = parse_int_list(F.col("_m.order"), 3)
    so = parse_int_list(F.col("_m.seasonal_order"), 4)
    return per_run.select(
        KEY,
        "file_name",
        *[F.col(f"_m.{c}").alias(c) for c in META_COLUMNS],
        tuple_text(o, 3).alias("order"),
        o[0].alias("order_p"),
        o[1].alias("order_d"),
        o[2].alias("order_q"),
        tuple_text(so, 4).alias("seasonal_order"),
        so[0].alias("seasonal_P"),
        so[1].alias("seasonal_D"),
        so[2].alias("seasonal_Q"),
        so[3].alias("seasonal_m"),
    ).withColumn("k_exog", F.col("k_exog").cast("long")).withColumn(
        "train_window_days", F.col("train_window_days").cast("long")
    )


def yesterday_local(as_of, tz: str = tc.DEFAULT_TZ):
    """Local date of ``as_of - 24 h``."""
    import datetime as _dt

    return tc.utc_to_local_wall(tc.python_instant(as_of) - _dt.timedelta(hours=24), tz).date()


def pick_unscored_run(issued: DataFrame, metrics: DataFrame, as_of, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Newest stored run per series that the metrics log does not name and whose local issue
    date is yesterday or earlier."""
    runs = stored_runs(issued, tz)
    scored = metrics.select(KEY, F.col("forecast_file").alias("file_name")).distinct()
    due = runs.join(scored, [KEY, "file_name"], "left_anti").where(
        F.col("issue_date") <= F.lit(yesterday_local(as_of, tz))
    )
    w = Window.partitionBy(KEY).orderBy(F.col("issue_local").desc(), F.col("file_name").desc())
    return due.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(KEY, "file_name", "issue_local")


def run_catalog(issued: DataFrame, top: int = 5, tz: str = tc.DEFAULT_TZ) -> DataFrame:
    """Run count per series and the ``top`` newest runs with issue time and stored rows."""
    runs = stored_runs(issued, tz)
    w = Window.partitionBy(KEY).orderBy(F.col("issue_local").desc(), F.col("file_name").desc())
    whole = Window.partitionBy(KEY)
    ranked = runs.withColumn("rank", F.row_number().over(w)).withColumn("run_count", F.count(F.lit(1)).over(whole))
    return ranked.where(F.col("rank") <= int(top)).select(
        KEY, F.col("rank").cast("int").alias("rank"), "file_name", "issue_local", "rows", "run_count"
    )


def retain_runs(runs: DataFrame, days_to_keep: int = 2) -> DataFrame:
    """Flag runs of the ``days_to_keep`` newest distinct local issue dates per series
    (``runs`` has key, file_name, issue_date)."""
    n = max(1, int(days_to_keep))
    w = Window.partitionBy(KEY).orderBy(F.col("issue_date").desc())
    return runs.withColumn("_r", F.dense_rank().over(w)).select(
        KEY, "file_name", "issue_date", (F.col("_r") <= n).alias("keep")
    )


def _replace_runs(rows: DataFrame, path: str, file_format: str) -> None:
    """Write rows so that each series' run in them replaces the stored one, and nothing else."""
    spark = rows.sparkSession
    if _exists(spark, path):
        held = spark.read.schema(rows.schema).format(file_format).load(path)
        held = held.join(rows.select("issue_date", "file_name").distinct(), ["issue_date", "file_name"], "left_semi")
        held = held.join(rows.select(KEY, "file_name").distinct(), [KEY, "file_name"], "left_anti")
        # The partitions read here are overwritten below.
        rows = cut_lineage(rows.unionByName(held))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("issue_date", "file_name").format(file_format).save(path)


def write_runs(runs: DataFrame, path: str) -> None:
    """Write run rows into the store; a rerun of the same issue replaces it."""
    _replace_runs(runs, path, "parquet")


def write_run_sidecars(runs: DataFrame, path: str) -> None:
    """One metadata side record per run (distinct metadata of its rows) as JSON lines."""
    side = runs.select(
        KEY,
        "file_name",
        F.regexp_replace("file_name", r"\.csv$", ".meta.json").alias("meta_file"),
        *[c for c in runs.columns if c in set(META_COLUMNS + ["order", "seasonal_order", "issue_date"])],
    ).distinct()
    _replace_runs(side, path, "json")


def as_issued_rows(stored: DataFrame) -> DataFrame:
    """Rows of the run store in the layout of landed runs, whose step times are text."""
    return stored.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ssxxx")).drop("step", "issue_date")
