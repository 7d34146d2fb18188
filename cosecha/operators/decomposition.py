"""Trend extraction and decomposition of every daily series into model features.

Per-series numerical steps run as grouped pandas stages of one series each; everything
around them (pattern extraction, selection, joins, assembling features) stays in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cosecha.functions import calendar
from cosecha.operators import kernels
from cosecha.operators.series import KEY
from cosecha.session import bounded_join, by_shuffle, spread_groups

DEFAULT_FRAC = 0.5
DEFAULT_MAX_R = 0.05
# A column whose range is a smaller share of its largest value is constant but for rounding.
FLAT = 1e-9
DEFAULT_ALPHA = 0.05
# Smoothing fractions tried by the automatic trend search, in order.
FRACTIONS = tuple(round(0.01 * i, 2) for i in range(1, 101))
POWER_GRANULARITIES = ("month_in_year", "day_in_week")


def _day_numbers(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds).to_numpy("datetime64[D]").astype(np.int64)).astype(float)


def lowess_trend(series: DataFrame, frac: float = DEFAULT_FRAC, iterations: int = 3) -> DataFrame:
    """Robust LOWESS trend of every series over its day numbers."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        y = pdf["y"].to_numpy(float)
        trend = kernels.lowess(_day_numbers(pdf["ds"]), y, frac, iterations)
        return pdf.assign(trend=trend)[["heading", "measure", "ds", "y", "trend"]]

    return spread_groups(series.select(*KEY, "ds", "y"), KEY).groupBy(*KEY).applyInPandas(
        fit, "heading string, measure string, ds date, y double, trend double")


def detrend(trended: DataFrame) -> DataFrame:
    """Additive (``y - trend``) and multiplicative (``y / trend``, null at 0) residuals."""
    return trended.select(*KEY, "ds", (F.col("y") - F.col("trend")).alias("additive"),
                          F.when(F.col("trend") != 0, F.col("y") / F.col("trend"))
                          .alias("multiplicative"))


@F.pandas_udf(DoubleType())
def pearson_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """Two-sided p-value of Pearson correlations ``r`` over ``n`` points (t test)."""
    return pd.Series([None if pd.isna(a) else kernels.pearson_p_value(float(a), int(b))
                      for a, b in zip(r, n)], dtype="float64")


def _varies(column: str) -> Column:
    """Whether an aggregated column differs by more than rounding."""
    return F.max(column) - F.min(column) > FLAT * F.max(F.abs(column))


def trend_season_correlation(trend: DataFrame, patterns: DataFrame,
                             order: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """Correlation of each series' trend with each of its seasonal patterns.

    ``r`` is Pearson's correlation (null when either side is constant), ``p_value`` its
    two-sided t-test p-value (0 when ``|r| = 1``), and ``picked`` marks the pattern with the
    largest ``|r|`` per series, ties to the first cycle in ``order``.
    """
    joined = by_shuffle(patterns, trend.select(*KEY, "ds", "trend"), [*KEY, "ds"])
    agg = joined.groupBy(*KEY, "granularity").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("trend", "pattern").alias("cov"),
        F.stddev_pop("trend").alias("st"), F.stddev_pop("pattern").alias("sp"),
        (_varies("trend") & _varies("pattern")).alias("varies"))
    r = F.when(F.col("varies"),
               F.least(F.greatest(F.col("cov") / (F.col("st") * F.col("sp")), F.lit(-1.0)),
                       F.lit(1.0)))
    ordinal = F.array_position(F.array(*[F.lit(g) for g in order]), F.col("granularity"))
    scored = agg.select(*KEY, "granularity", "n", r.alias("r"), ordinal.alias("ordinal"))
    w = Window.partitionBy(*KEY).orderBy(F.abs("r").desc_nulls_last(), "ordinal")
    return scored.select(
        *KEY, "granularity", "r", pearson_p_value(F.col("r"), F.col("n")).alias("p_value"),
        ((F.row_number().over(w) == 1) & F.col("r").isNotNull()).alias("picked"))


def _pick(trend: np.ndarray, patterns: np.ndarray) -> tuple[float | None, float | None]:
    """Largest-|r| pattern against ``trend`` (ties to the first column): ``(r, p)``."""
    best_r, best = None, -1.0
    for j in range(patterns.shape[1]):
        p = patterns[:, j]
        if all(np.ptp(v) > FLAT * np.abs(v).max() for v in (trend, p)):
            r = float(np.clip(np.corrcoef(trend, p)[0, 1], -1.0, 1.0))
            if abs(r) > best:
                best, best_r = abs(r), r
    if best_r is None:
        return None, None
    return best_r, kernels.pearson_p_value(best_r, len(trend))


def _passes(r, p, max_r: float, alpha: float) -> bool:
    return r is not None and abs(r) < max_r and p / 2 < alpha


def _series_arrays(pdf: pd.DataFrame):
    pdf = pdf.sort_values("ds").reset_index(drop=True)
    x = _day_numbers(pdf["ds"])
    y = pdf["y"].to_numpy(float)
    pats = np.array([np.asarray(p, float) for p in pdf["patterns"]]) if len(pdf) else None
    width = pats.shape[1] if pats is not None and pats.ndim == 2 else 0
    return pdf, x, y, pats, width


def auto_trend(series_with_patterns: DataFrame, max_r: float = DEFAULT_MAX_R,
               alpha: float = DEFAULT_ALPHA, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    """Smallest LOWESS fraction whose trend is nearly uncorrelated with the patterns.

    Input: one row per series day with ``y`` and ``patterns`` (array of the selected
    cycles' label means, in rank order). The search takes the first fraction, in order,
    whose most-correlated pattern has ``|r| < max_r`` and ``p / 2 < alpha``; otherwise, or
    without patterns, the last fraction. Returns per day ``trend`` plus the series'
    ``frac``, ``r`` and ``p_value``. Series are searched in parallel.
    """
    fractions = list(fractions)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, x, y, pats, width = _series_arrays(pdf)
        chosen = fractions[-1]
        r = p = None
        if width > 0:
            d3 = None if kernels.evenly_spaced(x) else kernels.cubed_distances(x)
            for frac in fractions:
                trend = kernels.lowess(x, y, frac, dist3=d3)
                r, p = _pick(trend, pats)
                chosen = frac
                if _passes(r, p, max_r, alpha):
                    break
        else:
            trend = kernels.lowess(x, y, chosen)
        return pd.DataFrame({"heading": pdf["heading"], "measure": pdf["measure"],
                             "ds": pdf["ds"], "y": y, "trend": trend, "frac": float(chosen),
                             "r": r, "p_value": p})

    return spread_groups(series_with_patterns, KEY).groupBy(*KEY).applyInPandas(
        search, "heading string, measure string, ds date, y double, trend double, "
                "frac double, r double, p_value double")


def selected_patterns(patterns: DataFrame, selection: DataFrame) -> DataFrame:
    """Per series day, the label-mean patterns of the selected cycles as an array in rank
    order (empty when the series has no selected cycle)."""
    chosen = patterns.join(selection.select(*KEY, "granularity", "rank"), [*KEY, "granularity"])
    return chosen.groupBy(*KEY, "ds").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "pattern"))),
                    lambda s: s["pattern"]).alias("patterns"))


def with_patterns(series: DataFrame, patterns: DataFrame, selection: DataFrame) -> DataFrame:
    """Series days with their selected patterns (``[]`` when none were selected)."""
    arr = selected_patterns(patterns, selection)
    return (by_shuffle(series.select(*KEY, "ds", "y"), arr, [*KEY, "ds"], "left")
            .withColumn("patterns", F.coalesce("patterns", F.array().cast("array<double>"))))


def features(auto: DataFrame, series_patterns: DataFrame) -> DataFrame:
    """Model features per day: the automatic trend followed by the selected patterns."""
    joined = by_shuffle(auto.select(*KEY, "ds", "y", "trend"),
                        series_patterns.select(*KEY, "ds", "patterns"), [*KEY, "ds"])
    return joined.select(*KEY, "ds", "y",
                         F.concat(F.array("trend"), F.col("patterns")).alias("features"))


def power_deseasonalize(diffs_labelled: DataFrame,
                        granularities: Sequence[str] = POWER_GRANULARITIES) -> DataFrame:
    """Standardised Yeo-Johnson transform per label, cycle after cycle, of every
    differenced series.

    Input columns: ``heading, measure, ds, dy`` and one label column per cycle. Each step
    fits lambda by maximum likelihood within every label, transforms, and standardises
    by the label's population mean and deviation (a zero deviation divides by 1); the
    next step works on the result. Returns one row per day with the final ``residual``
    and a ``steps`` array of ``(step, granularity, label, lambda, mean, std)``.
    """
    grans = list(granularities)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        v = pdf["dy"].to_numpy(float)
        params = [[] for _ in range(len(pdf))]
        for step, g in enumerate(grans, start=1):
            out = np.empty_like(v)
            labels = pdf[g].to_numpy()
            for label in np.unique(labels):
                m = labels == label
                lam = kernels.yeo_johnson_fit(v[m])
                psi = kernels.yeo_johnson(v[m], lam)
                mu, sd = float(psi.mean()), float(psi.std())
                out[m] = (psi - mu) / (sd if sd > 0 else 1.0)
                for i in np.flatnonzero(m):
                    params[i].append((step, g, int(label), float(lam), mu, sd))
            v = out
        return pd.DataFrame({"heading": pdf["heading"], "measure": pdf["measure"],
                             "ds": pdf["ds"], "residual": v,
                             "steps": [[dict(zip(("step", "granularity", "label", "lambda",
                                                  "mean", "std"), t)) for t in row]
                                       for row in params]})

    return spread_groups(diffs_labelled.select(*KEY, "ds", "dy", *grans), KEY).groupBy(
        *KEY).applyInPandas(
        fit, "heading string, measure string, ds date, residual double, "
             "steps array<struct<step:int, granularity:string, label:int, lambda:double, "
             "mean:double, std:double>>")


def power_parameters(deseasonalized: DataFrame) -> DataFrame:
    """The parameter table ``(heading, measure, step, granularity, label, lambda, mean, std)``."""
    return (deseasonalized.select(*KEY, F.explode("steps").alias("s"))
            .select(*KEY, "s.*").distinct())


def _inverse_yj(z, lam):
    """Inverse Yeo-Johnson of column ``z`` with parameter column ``lam``, plus a flag that
    is true where the inverse is undefined (negative power base)."""
    eps = 1e-12
    base_pos = z * lam + 1
    base_neg = 1 - (2 - lam) * z
    pos_val = F.when(F.abs(lam) < eps, F.expm1(z)).otherwise(
        F.when(base_pos > 0, F.pow(base_pos, 1 / lam) - 1))
    neg_val = F.when(F.abs(lam - 2) < eps, -F.expm1(-z)).otherwise(
        F.when(base_neg > 0, 1 - F.pow(base_neg, 1 / (2 - lam))))
    value = F.when(z >= 0, pos_val).otherwise(neg_val)
    bad = F.when(z >= 0, (F.abs(lam) >= eps) & (base_pos <= 0)).otherwise(
        (F.abs(lam - 2) >= eps) & (base_neg <= 0))
    return value, bad


def power_reseasonalize(residuals: DataFrame, params: DataFrame, labels: DataFrame,
                        granularities: Sequence[str] = POWER_GRANULARITIES) -> DataFrame:
    """Undo :func:`power_deseasonalize` and the differencing to rebuild series levels.

    ``residuals``: ``(heading, measure, ds, residual)``; ``params``: the parameter table;
    ``labels``: ``(heading, measure, ds, <label per cycle>)``. Steps are undone last to
    first; a running sum then rebuilds levels. Where an inverse is undefined the day is
    flagged ``out_of_domain`` and its level and every later level of the series are null.
    """
    df = by_shuffle(residuals, labels.select(*KEY, "ds", *granularities), [*KEY, "ds"])
    v = F.col("residual")
    bad = F.lit(False)
    steps = list(enumerate(granularities, start=1))
    for step, g in reversed(steps):
        p = params.where(F.col("step") == step).select(
            *KEY, F.col("label").alias(g), F.col("lambda").alias(f"lam{step}"),
            F.col("mean").alias(f"mu{step}"), F.col("std").alias(f"sd{step}"))
        df = bounded_join(df, p, [*KEY, g], "left")
    for step, g in reversed(steps):
        sd = F.when(F.col(f"sd{step}") > 0, F.col(f"sd{step}")).otherwise(F.lit(1.0))
        z = v * sd + F.col(f"mu{step}")
        v, b = _inverse_yj(z, F.col(f"lam{step}"))
        bad = bad | F.coalesce(b, F.lit(False))
    staged = df.select(*KEY, "ds", v.alias("dy"), bad.alias("out_of_domain"))
    w = Window.partitionBy(*KEY).orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    seen_bad = F.max(F.col("out_of_domain").cast("int")).over(w)
    level = F.sum("dy").over(w)
    return staged.select(*KEY, "ds", F.when(seen_bad == 0, level).alias("y"), "out_of_domain")


def fraction_table(auto: DataFrame) -> DataFrame:
    """One row per series: the chosen fraction and the picked pattern's ``r`` and p."""
    return auto.groupBy(*KEY).agg(F.first("frac").alias("frac"), F.first("r").alias("r"),
                                  F.first("p_value").alias("p_value"))



def training_days(series: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Flag each series day ``train`` when it is among the first ``floor(fraction * n)``
    days; every test target of the 80/20 split and of the shifted splits lies after."""
    w = Window.partitionBy(*KEY)
    rank = F.row_number().over(w.orderBy("ds"))
    return series.withColumn("train", rank <= F.floor(F.count(F.lit(1)).over(w) * F.lit(fraction)))


def training_patterns(labelled: DataFrame, train: DataFrame,
                      granularities: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """Label-mean patterns estimated on training days only and spread to every day; a
    label never seen in training takes the series' training mean."""
    from cosecha.operators import seasonality as seas

    flagged = by_shuffle(labelled, train.select(*KEY, "ds", "train"), [*KEY, "ds"])
    long = seas.long_labels(flagged, granularities, extra=["train"])
    means = long.where("train").groupBy(*KEY, "granularity", "label").agg(
        F.avg("y").alias("pattern"))
    overall = flagged.where("train").groupBy(*KEY).agg(F.avg("y").alias("fallback"))
    out = (long.join(means, [*KEY, "granularity", "label"], "left")
           .join(overall, KEY, "left"))
    return out.select(*KEY, "ds", "granularity", F.col("label").cast("int").alias("label"),
                      F.coalesce("pattern", "fallback").alias("pattern"))


def hold_trend(auto_train: DataFrame, series: DataFrame) -> DataFrame:
    """Extend a trend fitted on training days to every day by holding its last value."""
    w = Window.partitionBy(*KEY).orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    meta = auto_train.groupBy(*KEY).agg(F.first("frac").alias("frac"), F.first("r").alias("r"),
                                        F.first("p_value").alias("p_value"))
    joined = by_shuffle(series.select(*KEY, "ds", "y"), auto_train.select(*KEY, "ds", "trend"),
                        [*KEY, "ds"], "left").join(meta, KEY, "left")
    return joined.select(*KEY, "ds", "y", F.last("trend", ignorenulls=True).over(w).alias("trend"),
                         "frac", "r", "p_value")
