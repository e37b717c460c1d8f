"""Seasonal AR(1) regression, order (1,0,0)(0,1,0,m), with weekend and holiday regressors.

Model, with ``x`` the 0/1 regressors (is_weekend, is_hol) and ``m`` the season::

    d[t] = y[t] - y[t-m]     z[t] = x[t] - x[t-m]     r[t] = d[t] - beta . z[t]
    r[t] = phi * r[t-1] + e[t],   Var(e) = sigma2

Fitting is conditional least squares.  Its sufficient statistics are the 21 cross products of
``u = (d, z1, z2)[t]`` and ``v = (d, z1, z2)[t-1]`` over the usable hours, which Spark sums per
``(series, cutoff)`` without copying an hour into the folds that use it.  Only that one row per fold reaches
Python, where a vectorised alternating least-squares solve (Cochrane and Orcutt) runs over a
whole Arrow batch of folds.

Forecast, where ``y`` beyond ``T`` stands for the forecast of that hour::

    yhat[T+h] = y[T+h-m] + beta . z[T+h] + phi^h * r[T]
    var[h]    = sigma2 * sum(psi[j]^2, j = 0..h-1);   lo, hi = yhat -/+ q * sqrt(var[h])
    psi[j]    = sum(phi^(j-k*m), k = 0..floor(j/m))

Put into itself for ``s`` seasons, until ``T+h-s*m`` lies in the history, the forecast needs no loop::

    yhat[T+h] = y[T+h-s*m] + beta . (x[T+h] - x[T+h-s*m]) + r[T] * sum(phi^(h-i*m), i = 0..s-1)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import timecols as tc
from voltline.operators.baselines import seasonal_source
from voltline.operators.calendar import is_holiday, is_weekend
from voltline.operators.folds import (
    FoldSpec,
    dominated_range,
    filled_grid,
    fold_steps,
    fold_sums,
    lookup_values,
    with_offsets,
)
from voltline.operators.series import KEY
from voltline.session import ship_package

Z95 = 1.959963984540054
ALS_ITERATIONS = 200
PARTS = ["last_season_mw", "weekend_mw", "holiday_mw", "carry_over_mw"]
U = ("d", "z1", "z2")
MOMENT_NAMES = (
    [f"uu_{a}{b}" for i, a in enumerate(U) for b in U[i:]]
    + [f"vv_{a}{b}" for i, a in enumerate(U) for b in U[i:]]
    + [f"uv_{a}{b}" for a in U for b in U]
)


def exog(ts: Column) -> list[Column]:
    return [is_weekend(ts).cast("double"), is_holiday(ts).cast("double")]


def sarima_moments(series: DataFrame, spec: FoldSpec, m: int = 168, key: str = KEY) -> DataFrame:
    """Per fold ``(key, k)``: number of usable hours ``n`` and the 21 cross products.

    An hour ``t`` is usable in fold ``c`` when ``t <= c`` and the fold-local filled values at
    ``t, t-1, t-m, t-m-1`` all exist, i.e. the fill source of ``t-m-1`` lies inside the window.
    """
    w = Window.partitionBy(key).orderBy("ts")
    g = filled_grid(series, key)
    xw, xh = exog(F.col("ts"))
    g = g.withColumn("_xw", xw).withColumn("_xh", xh)
    yf = F.col("y_filled")

    def lag(c, n):
        return F.lag(c, n).over(w)

    g = g.select(
        key,
        "ts",
        "y",
        "y_filled",
        "source_ts",
        (yf - lag(yf, m)).alias("d"),
        (lag(yf, 1) - lag(yf, m + 1)).alias("d_1"),
        lag("source_ts", m + 1).alias("_a"),
        # the grid is dense and hourly, so a row lag is an hour lag
        (F.col("_xw") - lag("_xw", m)).alias("z1"),
        (F.col("_xh") - lag("_xh", m)).alias("z2"),
        (lag("_xw", 1) - lag("_xw", m + 1)).alias("z1_1"),
        (lag("_xh", 1) - lag("_xh", m + 1)).alias("z2_1"),
    ).where(F.col("d").isNotNull() & F.col("d_1").isNotNull() & F.col("_a").isNotNull())
    g = with_offsets(g, spec, key)
    u = {"d": F.col("d"), "z1": F.col("z1"), "z2": F.col("z2")}
    v = {"d": F.col("d_1"), "z1": F.col("z1_1"), "z2": F.col("z2_1")}
    sums = {"n": F.lit(1).cast("long")}
    for i, a in enumerate(U):
        sums |= {f"uu_{a}{b}": u[a] * u[b] for b in U[i:]} | {f"vv_{a}{b}": v[a] * v[b] for b in U[i:]}
        sums |= {f"uv_{a}{b}": u[a] * v[b] for b in U}
    return fold_sums(g, dominated_range(g, "_a", spec), spec, sums, key)


def _sym(pdf: pd.DataFrame, prefix: str) -> np.ndarray:
    n = len(pdf)
    out = np.zeros((n, 3, 3))
    for i, a in enumerate(U):
        for j, b in enumerate(U):
            name = f"{prefix}_{a}{b}" if i <= j else f"{prefix}_{b}{a}"
            out[:, i, j] = pdf[name].to_numpy(dtype=float)
    return out


def solve_cls(pdf: pd.DataFrame, iterations: int = ALS_ITERATIONS) -> pd.DataFrame:
    """Alternating least squares on aggregated moments, vectorised over rows (folds).

    A regressor whose difference is zero on every usable hour gets ``beta = 0``; remaining
    singular systems are solved with a pseudo-inverse.
    """
    n_rows = len(pdf)
    Suu, Svv = _sym(pdf, "uu"), _sym(pdf, "vv")
    Suv = np.zeros((n_rows, 3, 3))
    for i, a in enumerate(U):
        for j, b in enumerate(U):
            Suv[:, i, j] = pdf[f"uv_{a}{b}"].to_numpy(dtype=float)
    cross = Suv + np.transpose(Suv, (0, 2, 1))
    active = np.stack([Suu[:, 1, 1] > 0, Suu[:, 2, 2] > 0], axis=1).astype(float)
    mask = active[:, :, None] * active[:, None, :]
    phi = np.zeros(n_rows)
    beta = np.zeros((n_rows, 2))
    with np.errstate(all="ignore"):
        for _ in range(iterations):
            W = Suu - phi[:, None, None] * cross + (phi**2)[:, None, None] * Svv
            Wzz = W[:, 1:, 1:] * mask
            Wzd = W[:, 1:, 0] * active
            beta = np.einsum("nij,nj->ni", np.linalg.pinv(Wzz), Wzd) * active
            a = np.concatenate([np.ones((n_rows, 1)), -beta], axis=1)
            num = np.einsum("ni,nij,nj->n", a, Suv, a)
            den = np.einsum("ni,nij,nj->n", a, Svv, a)
            phi = np.where(den > 0, num / np.where(den > 0, den, 1.0), 0.0)
        W = Suu - phi[:, None, None] * cross + (phi**2)[:, None, None] * Svv
        a = np.concatenate([np.ones((n_rows, 1)), -beta], axis=1)
        sse = np.einsum("ni,nij,nj->n", a, W, a)
        n = pdf["n"].to_numpy(dtype=float)
        sigma2 = np.where(n > 0, np.maximum(sse, 0.0) / np.where(n > 0, n, 1.0), np.nan)
    out = pdf[[c for c in pdf.columns if c not in MOMENT_NAMES]].copy()
    out["phi"] = phi
    out["b_weekend"] = beta[:, 0]
    out["b_hol"] = beta[:, 1]
    out["sigma2"] = sigma2
    return out


def fit_moments(moments: DataFrame, m: int = 168, key: str = KEY) -> DataFrame:
    """Fitted ``phi, beta, sigma2`` per fold; folds with fewer than ``m + 2`` usable hours or a
    degenerate system get ``fit_ok = false`` and null parameters."""
    ids = [c for c in moments.columns if c not in MOMENT_NAMES]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in moments.schema.fields if f.name in ids]
        + ["phi double", "b_weekend double", "b_hol double", "sigma2 double"]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield solve_cls(pdf)

    ship_package(moments.sparkSession)
    fitted = moments.mapInPandas(solve, schema)
    ok = (F.col("n") >= int(m) + 2) & F.col("sigma2").isNotNull() & ~F.isnan("sigma2") & ~F.isnan("phi")
    return fitted.select(
        *ids,
        ok.alias("fit_ok"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("phi", "b_weekend", "b_hol", "sigma2")],
    )


def season_sums(phi: Column, h: Column, m: Column, seasons: Column) -> tuple[Column, Column]:
    """``sum(phi^(h-i*m))`` over the seasons after the first, and ``sum(psi[j]^2)`` over ``j < h``."""
    phi2 = phi * phi

    def powers(n: Column) -> Column:
        """Sum of ``phi^(2j)`` for ``j < n``."""
        return F.when(F.abs(1 - phi2) < 1e-12, n.cast("double")).otherwise((1 - F.pow(phi2, n)) / (1 - phi2))

    later = F.aggregate(F.sequence(F.lit(0), seasons - 1), F.lit(0.0), lambda a, i: a + F.when(i > 0, F.pow(phi, h - i * m)).otherwise(0.0))
    # Within season i, psi is phi^(j mod m) times the sum of phi^(k*m) for k <= i.
    start = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("total"))

    def add(a: Column, i: Column) -> Column:
        weight = a["weight"] + F.pow(phi, i * m)
        return F.struct(weight.alias("weight"), (a["total"] + weight * weight * powers(F.least(m, h - i * m))).alias("total"))

    return later, F.aggregate(F.sequence(F.lit(0), seasons - 1), start, add)["total"]


def forecast_from_params(
    series: DataFrame,
    spec: FoldSpec,
    params: DataFrame,
    folds: DataFrame,
    extra_tags: tuple[str, ...] = (),
    key: str = KEY,
    z: float = Z95,
    how: str = "inner",
    m: int | None = None,
) -> DataFrame:
    """Forecast ``H`` steps after each fold's cutoff from parameters per fold.

    ``params``: key, k, phi, b_weekend, b_hol, sigma2, m.  ``folds``: fold table.  Extra tags
    (``actual``, ``sn168``) are looked up in the same join.  Output: key, k, cutoff, h, ts,
    yhat, lo, hi, the forecast's four parts (``PARTS``, which add up to it) and one column per extra
    tag.  With ``how="left"`` folds without parameters
    keep their steps with null forecasts.  ``m`` fixes the season for every fold; otherwise it
    is read from ``params``.

    The lookup requests are built without the fitted parameters, which are joined once at the
    end, so a fit that runs in Python is evaluated once.
    """
    base = fold_steps(folds, spec.H)
    if m is None:
        steps = base.join(params.select(key, "k", "m"), [key, "k"], how)
        fitted = params.drop("m")
    else:
        steps = base.withColumn("m", F.lit(int(m)))
        fitted = params.drop("m") if "m" in params.columns else params
    mh = F.col("m")
    steps = steps.withColumn("_seasons", F.ceil(F.col("h") / mh).cast("int"))
    known = F.col("_seasons") * mh
    reqs = [
        steps.select(key, "k", "h", F.lit("src").alias("tag"), tc.plus_hours("ts", -known).alias("need_ts"), "lower"),
        steps.select(key, "k", "h", F.lit("last").alias("tag"), F.col("cutoff").alias("need_ts"), "lower"),
        steps.select(key, "k", "h", F.lit("lastm").alias("tag"), tc.plus_hours("cutoff", -mh).alias("need_ts"), "lower"),
    ]
    for tag in extra_tags:
        if tag == "actual":
            need = F.col("ts")
        elif tag.startswith("sn"):
            need = seasonal_source(F.col("cutoff"), F.col("h"), int(tag[2:]), F.col("train_rows"))
        else:
            raise ValueError(f"unknown lookup {tag}")
        reqs.append(steps.select(key, "k", "h", F.lit(tag).alias("tag"), need.alias("need_ts"), "lower"))
    req = reqs[0]
    for r in reqs[1:]:
        req = req.unionByName(r)
    tags = ["src", "last", "lastm", *extra_tags]
    vals = lookup_values(req, filled_grid(series, key), tags, key)
    xw, xh = exog(F.col("ts"))
    xwm, xhm = exog(tc.plus_hours("ts", -mh))
    xwk, xhk = exog(tc.plus_hours("ts", -known))
    cw, ch = exog(F.col("cutoff"))
    cwm, chm = exog(tc.plus_hours("cutoff", -mh))
    steps = steps.select(
        "*",
        (xw - xwm).alias("_zw"),
        (xh - xhm).alias("_zh"),
        (xwm - xwk).alias("_bw"),
        (xhm - xhk).alias("_bh"),
        (cw - cwm).alias("_cw"),
        (ch - chm).alias("_ch"),
    )
    j = steps.join(vals, [key, "k", "h"], "left").join(fitted, [key, "k"], how)
    bw, bh, phi = F.col("b_weekend"), F.col("b_hol"), F.col("phi")
    r_T = F.col("last") - F.col("lastm") - (bw * F.col("_cw") + bh * F.col("_ch"))
    h = F.col("h")
    earlier, spread = season_sums(phi, h, mh, F.col("_seasons"))
    j = j.select(
        "*",
        (F.col("src") + bw * F.col("_bw") + bh * F.col("_bh") + r_T * earlier).alias("last_season_mw"),
        (bw * F.col("_zw")).alias("weekend_mw"),
        (bh * F.col("_zh")).alias("holiday_mw"),
        (F.pow(phi, h) * r_T).alias("carry_over_mw"),
    )
    yhat = F.col("last_season_mw") + F.col("weekend_mw") + F.col("holiday_mw") + F.col("carry_over_mw")
    half = F.lit(z) * F.sqrt(F.col("sigma2") * spread)
    out = j.select(
        key,
        "k",
        "cutoff",
        "h",
        "ts",
        yhat.alias("yhat"),
        half.alias("_half"),
        "phi",
        "sigma2",
        *PARTS,
        *[F.col(t) for t in extra_tags],
    )
    return out.withColumn("lo", F.col("yhat") - F.col("_half")).withColumn("hi", F.col("yhat") + F.col("_half")).drop(
        "_half"
    )
