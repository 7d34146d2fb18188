"""Calendar seasonality of every daily series: labels, label distributions, the
Jensen-Shannon permutation test and label-mean seasonal patterns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cosecha.functions import calendar
from cosecha.operators import kernels
from cosecha.operators.series import KEY
from cosecha.session import by_shuffle, spread_groups

N_BINS = kernels.N_BINS
DEFAULT_RESAMPLES = 500
DEFAULT_ALPHA = 0.05
DEFAULT_SEED = 2023
BACKFIT_GRANULARITIES = ("month_in_year", "day_in_week")


def calendar_labels(series: DataFrame, true_quarter_in_semester: bool = False) -> DataFrame:
    """Each series day with its sixteen calendar labels (the value ``y`` is copied)."""
    labels = calendar.labels("ds", true_quarter_in_semester)
    return series.select(*KEY, "ds", "y", *[labels[g].alias(g) for g in calendar.GRANULARITIES])


def long_labels(labelled: DataFrame, granularities: Sequence[str] = calendar.CANDIDATES,
                extra: Sequence[str] = ()) -> DataFrame:
    """One row per day and granularity: ``(heading, measure, ds, y, granularity, label)``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), F.col(g).alias("label")) for g in granularities
    ])).alias("g")
    return labelled.select(*KEY, "ds", "y", *extra, pairs).select(
        *KEY, "ds", "y", *extra, "g.granularity", "g.label")


def granularity_priority(labelled: DataFrame, descending: bool = False) -> DataFrame:
    """Per series, the sixteen granularities ranked by distinct labels (fewest first, or
    most first with ``descending``; ties keep the fixed order). A granularity takes at
    most 366 labels, so each per-series set of distinct labels stays small."""
    counts = labelled.groupBy(*KEY).agg(
        *[F.size(F.collect_set(g)).alias(g) for g in calendar.GRANULARITIES])
    long = counts.select(*KEY, F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(g).alias("granularity"),
                 F.col(g).cast("long").alias("labels"))
        for i, g in enumerate(calendar.GRANULARITIES)
    ])).alias("g")).select(*KEY, "g.*")
    by_labels = F.col("labels").desc() if descending else F.col("labels").asc()
    w = Window.partitionBy(*KEY).orderBy(by_labels, "ordinal")
    return long.select(*KEY, "granularity", "labels",
                       F.row_number().over(w).cast("int").alias("priority"))


def bin_index(y: Column, lo: Column, hi: Column, n_bins: int = N_BINS) -> Column:
    """Bin 1..n_bins of ``y`` on ``[lo, hi]`` with edges ``lo + k (hi - lo) / n_bins``; the
    top edge joins the last bin and a zero range puts every value in bin 1."""
    width = (hi - lo) / n_bins
    raw = F.least(F.greatest(F.floor((y - lo) / width), F.lit(0)), F.lit(n_bins - 1))
    down = F.when(y < lo + raw * width, raw - 1).otherwise(raw)
    up = F.when((y >= lo + (down + 1) * width) & (down != n_bins - 1), down + 1).otherwise(down)
    clipped = F.least(F.greatest(up, F.lit(0)), F.lit(n_bins - 1))
    return F.when(hi > lo, clipped + 1).otherwise(F.lit(1)).cast("int")


def label_ranges(long: DataFrame) -> DataFrame:
    """Per series and cycle, the kept labels (at least two days) with their day counts and
    the pooled range ``lo``/``hi`` of the kept days. The days are reduced to one row per
    label before the window over a cycle's labels runs."""
    per_label = long.groupBy(*KEY, "granularity", "label").agg(
        F.count(F.lit(1)).alias("days"), F.min("y").alias("lo_l"), F.max("y").alias("hi_l"))
    cycle = Window.partitionBy(*KEY, "granularity")
    return per_label.where(F.col("days") >= 2).select(
        *KEY, "granularity", "label", "days", F.min("lo_l").over(cycle).alias("lo"), F.max("hi_l").over(cycle).alias("hi"))


def label_histograms(labelled: DataFrame,
                     granularities: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """Each kept label's probability vector over ten equal-width bins of its cycle's pooled
    range; empty bins are listed with probability 0.

    The long rows (one per day and cycle) are shuffled to their labels' ranges, as there are
    too many to hold in one place, and counted per label in one aggregation.
    """
    long = long_labels(labelled, granularities)
    binned = by_shuffle(long, label_ranges(long), [*KEY, "granularity", "label"]).withColumn(
        "bin", bin_index(F.col("y"), F.col("lo"), F.col("hi")))
    counts = binned.groupBy(*KEY, "granularity", "label", "days").agg(
        F.array(*[F.count_if(F.col("bin") == b) for b in range(1, N_BINS + 1)]).alias("counts"))
    return counts.select(*KEY, "granularity", "label", "days", F.posexplode("counts").alias("place", "n")).select(
        *KEY, "granularity", F.col("label").cast("int").alias("label"),
        (F.col("place") + 1).alias("bin"), "days", (F.col("n") / F.col("days")).alias("probability"))


def max_js_distance(histograms: DataFrame) -> DataFrame:
    """Largest pairwise Jensen-Shannon distance between the labels of each cycle.

    Each (series, cycle) group holds at most 53 labels of ten bins and is reduced to one
    row by a NumPy kernel; pairs are never materialised as rows.
    """
    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["label", "bin"])
        labels = pdf["label"].unique()
        prob = pdf["probability"].to_numpy(float).reshape(len(labels), N_BINS)
        stat = float(kernels.max_js_distance(prob)) if len(labels) >= 2 else None
        return pd.DataFrame({
            "heading": [pdf["heading"].iat[0]], "measure": [pdf["measure"].iat[0]],
            "granularity": [pdf["granularity"].iat[0]], "labels": [len(labels)],
            "statistic": [stat]})

    groups = spread_groups(histograms, [*KEY, "granularity"]).groupBy(*KEY, "granularity")
    return groups.applyInPandas(
        reduce, "heading string, measure string, granularity string, labels long, "
                "statistic double")


def seasonality_test(labelled: DataFrame, resamples: int = DEFAULT_RESAMPLES,
                     seed: int = DEFAULT_SEED,
                     granularities: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """One-sided permutation test of the largest Jensen-Shannon distance between labels,
    per series and calendar cycle.

    One group is one series with its label columns (at most one row per day), so a
    series' days cross to Python once for all its cycles. Each (series, cycle) test is
    seeded from ``(seed, heading, measure, granularity)``, so results do not depend on
    partitioning or row order.
    """
    grans = list(granularities)
    cols = [*KEY, "ds", "y", *grans]

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        heading, measure = pdf["heading"].iat[0], pdf["measure"].iat[0]
        y = pdf["y"].to_numpy(float)
        out = []
        for g in grans:
            labels = pdf[g].to_numpy()
            values, counts = np.unique(labels, return_counts=True)
            keep = np.isin(labels, values[counts >= 2])
            codes = np.searchsorted(values[counts >= 2], labels[keep]).astype(np.int64)
            stat, p = kernels.permutation_test(codes, y[keep], resamples,
                                               kernels.stable_seed(seed, heading, measure, g))
            out.append((heading, measure, g, stat, p))
        return pd.DataFrame(out, columns=["heading", "measure", "granularity", "statistic",
                                          "p_value"])

    return spread_groups(labelled.select(*cols), KEY).groupBy(*KEY).applyInPandas(
        test, "heading string, measure string, granularity string, statistic double, "
              "p_value double")


def select_granularities(tests: DataFrame, priority: DataFrame,
                         alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Significant cycles of every series (``p_value < alpha``), ranked by priority."""
    sig = tests.where(F.col("p_value") < alpha).join(
        priority.select(*KEY, "granularity", "priority"), [*KEY, "granularity"])
    w = Window.partitionBy(*KEY).orderBy("priority")
    return sig.select(*KEY, "granularity", "priority",
                      F.row_number().over(w).cast("int").alias("rank"), "p_value")


# Coefficients of Acklam's rational approximation of the inverse normal distribution
# function (relative error below 1.2e-9).
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_P_LOW = 0.02425


def _poly(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as a native expression."""
    q_low = F.sqrt(-2 * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + 1)
    q = p - 0.5
    r = q * q
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + 1)
    q_high = F.sqrt(-2 * F.log(1 - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + 1)
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(mid)


def quantile_normalize(series: DataFrame, clip: float = 1e-7) -> DataFrame:
    """Map each series through its empirical distribution to standard normal scores.

    Mean ranks (ties share the average rank) give ``u = (r - 1) / (n - 1)``, clipped to
    ``[clip, 1 - clip]`` before the normal quantile; a one-day series gets ``u = 0.5``.
    """
    ws = Window.partitionBy(*KEY)
    r = (F.rank().over(ws.orderBy("y"))
         + (F.count(F.lit(1)).over(Window.partitionBy(*KEY, "y")) - 1) / 2.0)
    n = F.count(F.lit(1)).over(ws)
    ranked = series.select(*KEY, "ds", "y", r.alias("r"), n.alias("n"))
    u = F.when(F.col("n") > 1, (F.col("r") - 1) / (F.col("n") - 1)).otherwise(F.lit(0.5))
    uc = F.least(F.greatest(u, F.lit(clip)), F.lit(1 - clip))
    z = F.when(F.abs(uc - 0.5) < 1e-15, F.lit(0.0)).otherwise(normal_quantile(uc))
    return ranked.select(*KEY, "ds", "y", z.alias("z"))


def seasonal_means(labelled: DataFrame,
                   granularities: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """Label-mean seasonal patterns: per day and cycle, the mean of ``y`` over the days of
    the series sharing that day's label. Patterns are independent and not centred."""
    long = long_labels(labelled, granularities)
    w = Window.partitionBy(*KEY, "granularity", "label")
    return long.select(*KEY, "ds", "granularity", F.col("label").cast("int").alias("label"),
                       F.avg("y").over(w).alias("pattern"))


def label_quantiles(labelled: DataFrame,
                    granularities: Sequence[str] = calendar.CANDIDATES) -> DataFrame:
    """Median, quartiles and outer eighths of ``y`` per series, cycle and label."""
    probs = [0.125, 0.25, 0.5, 0.75, 0.875]
    long = long_labels(labelled, granularities)
    agg = long.groupBy(*KEY, "granularity", "label").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("y", F.array(*[F.lit(p) for p in probs])).alias("q"))
    names = ["q125", "q25", "q50", "q75", "q875"]
    return agg.select(*KEY, "granularity", F.col("label").cast("int").alias("label"), "days",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def seasonal_backfit(labelled: DataFrame, granularities: Sequence[str] = BACKFIT_GRANULARITIES,
                     rounds: int = 10) -> DataFrame:
    """Additive seasonal patterns plus a residual by back-fitting label means.

    Cycles are visited fewest labels first (ties in fixed order). In each of ``rounds``,
    each cycle's pattern is re-estimated as the label mean of the residual with its own
    pattern added back. One group is one series.
    """
    order = {g: i for i, g in enumerate(calendar.GRANULARITIES)}
    cols = [*KEY, "ds", "y", *granularities]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        y = pdf["y"].to_numpy(float)
        seq = sorted(granularities, key=lambda g: (pdf[g].nunique(), order[g]))
        codes = {g: pd.factorize(pdf[g], sort=True)[0] for g in seq}
        patterns = {g: np.zeros(len(y)) for g in seq}
        resid = y.copy()
        for _ in range(rounds):
            for g in seq:
                resid = resid + patterns[g]
                sums = np.bincount(codes[g], weights=resid)
                cnt = np.bincount(codes[g])
                patterns[g] = (sums / cnt)[codes[g]]
                resid = resid - patterns[g]
        out = [pd.DataFrame({"heading": pdf["heading"], "measure": pdf["measure"],
                             "ds": pdf["ds"], "granularity": g, "label": pdf[g].astype("int32"),
                             "pattern": patterns[g], "residual": resid}) for g in seq]
        return pd.concat(out, ignore_index=True)

    return spread_groups(labelled.select(*cols), KEY).groupBy(*KEY).applyInPandas(
        fit, "heading string, measure string, ds date, granularity string, label int, "
             "pattern double, residual double")


def residual_moments(backfit: DataFrame) -> DataFrame:
    """Mean, population standard deviation and excess kurtosis of each series' residual
    (counted once per day). The kurtosis is null for a residual that is constant but for
    rounding."""
    size = F.abs("residual") + F.abs("pattern")
    first = backfit.groupBy(*KEY, "ds").agg(F.first("residual").alias("e"), F.max(size).alias("size"))
    agg = first.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("mean"),
        F.stddev_pop("e").alias("std"), F.max("size").alias("size"),
        F.kurtosis("e").alias("k"))
    return agg.select(*KEY, "n", "mean", "std",
                      F.when(F.col("std") > 1e-12 * F.col("size"), F.col("k")).alias("kurtosis"))


def seasonal_regression(patterns: DataFrame, series: DataFrame,
                        granularities: Sequence[str] = BACKFIT_GRANULARITIES) -> DataFrame:
    """Least-squares coefficients (no intercept, minimum norm) of ``y`` on the label-mean
    patterns of each series, and the fit's residual sum of squares."""
    wide = patterns.where(F.col("granularity").isin(*granularities)).groupBy(*KEY, "ds").pivot(
        "granularity", list(granularities)).agg(F.first("pattern"))
    joined = by_shuffle(wide, series.select(*KEY, "ds", "y"), [*KEY, "ds"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        x = pdf[list(granularities)].to_numpy(float)
        coef, rss, _ = kernels.lstsq_min_norm(x, pdf["y"].to_numpy(float))
        return pd.DataFrame({"heading": pdf["heading"].iat[0], "measure": pdf["measure"].iat[0],
                             "granularity": list(granularities), "coefficient": coef,
                             "rss": rss})

    return spread_groups(joined, KEY).groupBy(*KEY).applyInPandas(
        fit, "heading string, measure string, granularity string, coefficient double, "
             "rss double")
