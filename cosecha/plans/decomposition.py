"""Jobs that split every daily series into trend and seasonal regressors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.operators import decomposition as dec
from cosecha.operators import seasonality as seas
from cosecha.operators import series as series_ops
from cosecha.plans import common
from cosecha.plans import seasonality as season_jobs
from cosecha.session import by_shuffle, materialize, stored, work_path


def stored_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily series (see :func:`cosecha.plans.common.stored_daily`)."""
    return common.stored_daily(spark, base_dir)


def lowess_trend(spark: SparkSession, base_dir: str, frac: float = dec.DEFAULT_FRAC) -> DataFrame:
    """Robust LOWESS trend of every daily series."""
    return dec.lowess_trend(common.stored_daily(spark, base_dir), frac)


def detrend(spark: SparkSession, base_dir: str, frac: float = dec.DEFAULT_FRAC) -> DataFrame:
    """Additive and multiplicative detrended series (trend at ``frac``)."""
    return dec.detrend(dec.lowess_trend(common.stored_daily(spark, base_dir), frac))


def trend_season_correlation(spark: SparkSession, base_dir: str,
                             frac: float = dec.DEFAULT_FRAC) -> DataFrame:
    """Correlation of each series' trend with each candidate seasonal pattern."""
    daily = stored_series(spark, base_dir)
    patterns = seas.seasonal_means(seas.calendar_labels(daily))
    return dec.trend_season_correlation(dec.lowess_trend(daily, frac), patterns)


def decomposition(spark: SparkSession, daily: DataFrame,
                  resamples: int = seas.DEFAULT_RESAMPLES, seed: int = seas.DEFAULT_SEED,
                  alpha: float = seas.DEFAULT_ALPHA, fit_on: str = "all",
                  fraction: float = 0.8, tests: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Automatic trend and features of stored daily series.

    Returns ``(auto, features)``: ``auto`` holds per day the trend at the chosen fraction
    with the series' ``frac``, ``r`` and ``p_value``; ``features`` holds per day ``y`` and
    ``[trend, pattern_1, ...]``. Both are written once to the shared work folder.

    ``fit_on="all"`` fits the seasonality tests, patterns and trend on every day of a
    series. ``fit_on="train"`` uses only its first ``fraction`` of days, so no value of a
    backtest's test span reaches the regressors: patterns are training label means and
    the trend holds its last training value afterwards. ``tests`` may pass seasonality
    tests already computed on the same days.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    labelled = seas.calendar_labels(daily)
    if fit_on == "all":
        fit_labelled = labelled
        patterns = seas.seasonal_means(labelled)
    else:
        train = materialize(dec.training_days(daily, fraction), spark, "training_days")
        fit_labelled = by_shuffle(labelled, train.where("train").select(*series_ops.KEY, "ds"),
                                  [*series_ops.KEY, "ds"], "left_semi")
        patterns = dec.training_patterns(labelled, train)
    if tests is None:
        tests = seas.seasonality_test(fit_labelled, resamples, seed)
    selection = materialize(
        seas.select_granularities(tests, seas.granularity_priority(fit_labelled), alpha),
        spark, "selected_granularities")
    swp = materialize(dec.with_patterns(daily, patterns, selection), spark, "series_patterns")
    if fit_on == "all":
        auto = materialize(dec.auto_trend(swp), spark, "auto_trend")
    else:
        swp_train = by_shuffle(swp, train.where("train").select(*series_ops.KEY, "ds"),
                               [*series_ops.KEY, "ds"], "left_semi")
        auto = materialize(dec.hold_trend(dec.auto_trend(swp_train), daily), spark, "auto_trend")
    feats = materialize(dec.features(auto, swp), spark, "features")
    return auto, feats


def stored_decomposition(spark: SparkSession, base_dir: str,
                         resamples: int = seas.DEFAULT_RESAMPLES, seed: int = seas.DEFAULT_SEED,
                         alpha: float = seas.DEFAULT_ALPHA,
                         fit_on: str = "all") -> tuple[DataFrame, DataFrame]:
    """:func:`decomposition` of the stored series, computed once per input version and
    parameters within an application and shared by every model job."""
    key = (base_dir, common.input_version(spark, base_dir), resamples, seed, alpha, fit_on)
    built = {}

    def build(part):
        if not built:
            tests = (season_jobs.stored_tests(spark, base_dir, resamples, seed)
                     if fit_on == "all" else None)
            built["auto"], built["features"] = decomposition(
                spark, stored_series(spark, base_dir), resamples, seed, alpha, fit_on,
                tests=tests)
        return built[part]

    auto = stored(spark, "auto_trend_table", key, lambda: build("auto"))
    feats = stored(spark, "feature_table", key, lambda: build("features"))
    return auto, feats


def auto_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen smoothing fraction per series, with the picked pattern's correlation; the
    trend at that fraction is written to the shared work folder alongside."""
    auto, _ = stored_decomposition(spark, base_dir)
    return dec.fraction_table(auto)


def decompose_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features of every series: automatic trend, then significant patterns."""
    _, feats = stored_decomposition(spark, base_dir)
    return feats


def power_input(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Differenced series joined with their month and weekday labels, and the labels."""
    labelled = seas.calendar_labels(daily).select(
        *series_ops.KEY, "ds", *dec.POWER_GRANULARITIES)
    diffs = series_ops.difference(daily)
    return by_shuffle(diffs, labelled, [*series_ops.KEY, "ds"]), labelled


def power_deseasonalize(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Residuals of the per-label Yeo-Johnson deseasonalisation of every differenced
    series; the fitted parameter table is written to ``out_dir/parameters``."""
    out_dir = out_dir or work_path(spark, "power_transform")
    joined, _ = power_input(stored_series(spark, base_dir))
    staged = materialize(dec.power_deseasonalize(joined), spark, "power_steps")
    dec.power_parameters(staged).write.mode("overwrite").parquet(f"{out_dir}/parameters")
    return staged.select(*series_ops.KEY, "ds", "residual")


def power_reseasonalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series levels rebuilt from the deseasonalised residuals and their parameters."""
    daily = stored_series(spark, base_dir)
    joined, labelled = power_input(daily)
    staged = materialize(dec.power_deseasonalize(joined), spark, "power_steps")
    params = dec.power_parameters(staged)
    return dec.power_reseasonalize(staged.select(*series_ops.KEY, "ds", "residual"), params,
                                   labelled)

