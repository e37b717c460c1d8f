"""Walk-forward folds without a range join.

Cutoffs of a series are ``c_k = c0 + k * step`` with ``c0 = T - 24 * eval_days`` hours, so the
folds a grid row belongs to form a contiguous range of ``k`` that follows from arithmetic on the
row's own hour offset.  Where only sums are needed (null counts, the MASE scale, regression moments),
rows with the same range are added up first, and only those few sums are given to the folds
(:func:`fold_sums`).  Nothing is compared pairwise.

Fold-local forward fill
-----------------------
A training window is filled from its own first row only.  With ``y_filled`` and ``source_ts``
from a whole-series forward fill, the fold-local value at ``s`` is ``y_filled`` when
``source_ts > c - window`` and null otherwise, so every fold shares one fill pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.series import KEY, forward_fill


@dataclass(frozen=True)
class FoldSpec:
    """Walk-forward layout.  ``latest=True`` means a single cutoff at the last hour ``T``."""

    H: int = 24
    win_days: int = 90
    eval_days: int = 30
    step_hours: int = 24
    min_train_points: int | None = None
    latest: bool = False

    @property
    def win_hours(self) -> int:
        return 24 * int(self.win_days)

    @property
    def first_offset(self) -> int:
        return 0 if self.latest else 24 * int(self.eval_days)

    @property
    def step(self) -> int:
        return max(1, int(self.step_hours))

    @property
    def n_folds(self) -> int:
        if self.latest:
            return 1
        span = 24 * int(self.eval_days) - int(self.H)
        return span // self.step + 1 if span >= 0 else 0


def _ceil_div(x: Column, d: int) -> Column:
    return (-F.floor(-x / F.lit(float(d)))).cast("int")


def series_bounds(series: DataFrame, key: str = KEY) -> DataFrame:
    return series.groupBy(key).agg(F.min("ts").alias("_first"), F.max("ts").alias("_T"))


def filled_grid(series: DataFrame, key: str = KEY) -> DataFrame:
    """Grid with whole-series fill: key, ts, y, y_filled, source_ts (reused when present)."""
    if "y_filled" in series.columns and "source_ts" in series.columns:
        return series.select(key, "ts", "y", "y_filled", "source_ts")
    return forward_fill(series.select(key, "ts", "y"), key)


def fold_table(series: DataFrame, spec: FoldSpec, key: str = KEY, bounds: DataFrame | None = None) -> DataFrame:
    """One row per kept fold: key, k, cutoff, lower (= cutoff - window), train_start,
    train_rows, test_rows, _first, _T."""
    b = bounds if bounds is not None else series_bounds(series, key)
    K = spec.n_folds
    if K <= 0:
        return b.select(
            key,
            F.lit(0).alias("k"),
            F.col("_T").alias("cutoff"),
            F.col("_T").alias("lower"),
            F.col("_T").alias("train_start"),
            F.lit(0).cast("long").alias("train_rows"),
            F.lit(0).cast("long").alias("test_rows"),
            "_first",
            "_T",
        ).where(F.lit(False))
    f = b.select(key, "_first", "_T", F.explode(F.sequence(F.lit(0), F.lit(K - 1))).alias("k"))
    cutoff = tc.plus_hours("_T", F.col("k") * spec.step - spec.first_offset)
    f = f.withColumn("cutoff", cutoff).withColumn("lower", tc.plus_hours("cutoff", -spec.win_hours))
    f = f.withColumn("train_start", F.greatest(F.col("_first"), tc.plus_hours("lower", 1)))
    train_rows = F.when(
        F.col("cutoff") >= F.col("_first"), tc.hours_between("cutoff", "train_start") + 1
    ).otherwise(F.lit(0.0))
    test_hi = F.least(tc.plus_hours("cutoff", int(spec.H)), F.col("_T"))
    test_lo = F.greatest(F.col("cutoff"), tc.plus_hours("_first", -1))
    test_rows = F.greatest(tc.hours_between(test_hi, test_lo), F.lit(0.0))
    f = f.withColumn("train_rows", train_rows.cast("long")).withColumn("test_rows", test_rows.cast("long"))
    if not spec.latest:
        f = f.where(F.col("test_rows") > 0)
    if spec.min_train_points is not None:
        f = f.where(F.col("train_rows") >= int(spec.min_train_points))
    return f


def with_offsets(grid: DataFrame, spec: FoldSpec, key: str = KEY, bounds: DataFrame | None = None) -> DataFrame:
    """Adds ``_o`` = hours from the first cutoff ``c0`` to ``ts`` and the series bounds."""
    b = bounds if bounds is not None else series_bounds(grid, key)
    g = grid.join(b, key)
    c0 = tc.plus_hours("_T", -spec.first_offset)
    return g.withColumn("_o", tc.hours_between(F.col("ts"), c0).cast("long"))


def explode_folds(df: DataFrame, k_lo: Column, k_hi: Column, spec: FoldSpec) -> DataFrame:
    """Explode each row into folds ``k`` in ``[k_lo, k_hi]`` clipped to the fold range."""
    lo = F.greatest(k_lo, F.lit(0))
    hi = F.least(k_hi, F.lit(spec.n_folds - 1))
    return df.withColumn("k", F.explode(F.when(lo <= hi, F.sequence(lo, hi))))


def dominated_range(offset_grid: DataFrame, src_col: str, spec: FoldSpec) -> tuple[Column, Column]:
    """First and last fold with ``s <= c`` and ``src > c - window`` (used where a value counts in a fold
    only if an earlier source hour lies inside the fold's window)."""
    oa = tc.hours_between(F.col(src_col), tc.plus_hours("_T", -spec.first_offset)).cast("long")
    return _ceil_div(F.col("_o"), spec.step), _ceil_div(oa + spec.win_hours, spec.step) - 1


def fold_sums(offset_grid: DataFrame, ks: tuple[Column, Column], spec: FoldSpec, sums: dict[str, Column], key: str = KEY) -> DataFrame:
    """Sums of row values per fold ``(key, k)``, where each row belongs to all folds of a range.

    Rows of a series start and stop to count at few different folds, so they are added up by range
    (at most two ranges for each fold when a window is longer than the evaluated span) before the
    ranges are opened.  No row is copied.
    """
    lo, hi = F.greatest(ks[0], F.lit(0)), F.least(ks[1], F.lit(spec.n_folds - 1))
    ranged = offset_grid.select("*", lo.alias("_lo"), hi.alias("_hi")).where("_lo <= _hi")
    cells = ranged.groupBy(key, "_lo", "_hi").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    opened = cells.select(key, F.explode(F.sequence("_lo", "_hi")).alias("k"), *sums)
    return opened.groupBy(key, "k").agg(*[F.sum(name).alias(name) for name in sums])


def dominated_membership(offset_grid: DataFrame, src_col: str, spec: FoldSpec) -> DataFrame:
    """Rows exploded into the folds of :func:`dominated_range`, for models that need the rows themselves."""
    return explode_folds(offset_grid.where(F.col(src_col).isNotNull()), *dominated_range(offset_grid, src_col, spec), spec)


def fold_null_counts(series: DataFrame, spec: FoldSpec, key: str = KEY) -> DataFrame:
    """Per fold: train rows with a value after fold-local filling, and null test rows."""
    grid = with_offsets(filled_grid(series, key), spec, key)
    one = F.lit(1).cast("long")
    known = grid.where(F.col("source_ts").isNotNull())
    tr = fold_sums(known, dominated_range(known, "source_ts", spec), spec, {"train_known": one}, key)
    o = F.col("_o")
    te = fold_sums(grid.where(F.col("y").isNull()), (_ceil_div(o - spec.H, spec.step), _ceil_div(o, spec.step) - 1), spec, {"test_nulls": one}, key)
    return tr.join(te, [key, "k"], "full_outer")


def walk_forward_folds(series: DataFrame, spec: FoldSpec = FoldSpec(), key: str = KEY) -> DataFrame:
    folds = fold_table(series, spec, key)
    nulls = fold_null_counts(series, spec, key)
    return folds.join(nulls, [key, "k"], "left").select(
        key,
        "cutoff",
        "train_start",
        "train_rows",
        (F.col("train_rows") - F.coalesce("train_known", F.lit(0))).alias("train_nulls"),
        "test_rows",
        F.coalesce("test_nulls", F.lit(0)).cast("long").alias("test_nulls"),
    )


def fold_steps(folds: DataFrame, H: int) -> DataFrame:
    """One row per fold and forecast step ``h``; ``ts = cutoff + h`` hours."""
    return folds.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(int(H))))).withColumn(
        "ts", tc.plus_hours("cutoff", F.col("h"))
    )


def lookup_values(requests: DataFrame, grid: DataFrame, tags: list[str], key: str = KEY, ids=("k", "h")) -> DataFrame:
    """Resolve point lookups in one join.

    ``requests`` rows: key, *ids, ``tag``, ``need_ts``, ``lower``.  A tag ``actual`` returns the
    raw ``y`` at ``need_ts``; any other tag returns the fold-local filled value (``y_filled``
    when ``source_ts > lower``).  Output: key, *ids, one column per tag.
    """
    g = grid.select(
        F.col(key).alias("_gk"), F.col("ts").alias("_gts"), F.col("y").alias("_gy"), "y_filled", "source_ts"
    )
    j = requests.join(g, (F.col(key) == F.col("_gk")) & (F.col("need_ts") == F.col("_gts")), "left")
    value = F.when(F.col("tag") == "actual", F.col("_gy")).otherwise(
        F.when(F.col("source_ts") > F.col("lower"), F.col("y_filled"))
    )
    return j.groupBy(key, *ids).pivot("tag", tags).agg(F.first(value, ignorenulls=True))


def mase_scales(series: DataFrame, spec: FoldSpec, m: int = 168, key: str = KEY) -> DataFrame:
    """Per fold: mean of ``|f[t] - f[t - m]|`` over training pairs where both fold-local filled
    values exist (``scale``)."""
    w = Window.partitionBy(key).orderBy("ts")
    g = filled_grid(series, key)
    g = g.withColumn("_d", F.abs(F.col("y_filled") - F.lag("y_filled", int(m)).over(w))).withColumn(
        "_a", F.lag("source_ts", int(m)).over(w)
    )
    g = with_offsets(g.where(F.col("_d").isNotNull()), spec, key)
    sums = {"total": F.col("_d"), "pairs": F.lit(1).cast("long")}
    return fold_sums(g, dominated_range(g, "_a", spec), spec, sums, key).select(key, "k", (F.col("total") / F.col("pairs")).alias("scale"))
