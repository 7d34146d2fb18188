"""Jobs that backtest forecasting models on every series and rank them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.operators import decomposition as dec
from cosecha.operators import forecasting as fc
from cosecha.operators.series import KEY
from cosecha.plans import common
from cosecha.plans import decomposition as dec_jobs
from cosecha.session import materialize, stored, work_path
from cosecha.sources import sheets


def feature_table(spark: SparkSession, base_dir: str, fit_on: str = "all") -> DataFrame:
    """The stored feature table (trend, then selected patterns) shared by all models.

    ``fit_on="train"`` builds the regressors from training days only (no look-ahead into
    the test span); the default fits them on all days.
    """
    _, feats = dec_jobs.stored_decomposition(spark, base_dir, fit_on=fit_on)
    return feats


def _shifted(spark, base_dir, names, params=None) -> DataFrame:
    return fc.shifted_forecasts(fc.supervised_pairs(feature_table(spark, base_dir)), names, params)


def forecast_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """No-intercept least squares from today's features to the value 30, 60 and 90 days
    ahead, with 95% intervals, on every series' test pairs."""
    return _shifted(spark, base_dir, ["linear_regression"])


def forecast_gam(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive model with a linear trend term and cyclic penalised splines of the
    patterns, per series and horizon."""
    return _shifted(spark, base_dir, ["gam"])


def forecast_arimax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression on the features with ARMA(1,1) errors, forecasting the whole test span
    from the end of training, per series and horizon."""
    return _shifted(spark, base_dir, ["arima"])


def forecast_boosted(spark: SparkSession, base_dir: str,
                     params: Mapping[str, dict] | None = None) -> DataFrame:
    """Gradient-boosted regression trees from today's features to the value ahead."""
    return _shifted(spark, base_dir, ["gradient_boosting"], params)


def forecast_additive_lagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changepoint trend model with all features (trend included) as regressors, shifted
    by each horizon."""
    return _shifted(spark, base_dir, ["prophet_3"])


def forecast_additive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changepoint trend with yearly seasonality, no regressors and no shift, over the
    last fifth of every series."""
    return fc.unshifted_forecasts(feature_table(spark, base_dir), ["prophet_1"])


def forecast_additive_seasonal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changepoint trend with the seasonal patterns as regressors (trend left out), no
    shift, over the last fifth of every series."""
    return fc.unshifted_forecasts(feature_table(spark, base_dir), ["prophet_2"])


def forecast_residual(spark: SparkSession, base_dir: str, fraction: float = 0.7) -> DataFrame:
    """Forecast the power-deseasonalised residuals with ARIMA(1,1,1) and rebuild series
    levels by inverting the transforms; one row per test day."""
    daily = dec_jobs.stored_series(spark, base_dir)
    joined, labelled = dec_jobs.power_input(daily)
    staged = materialize(dec.power_deseasonalize(joined), spark, "power_steps")
    params = dec.power_parameters(staged)
    forecasts = materialize(fc.residual_forecasts(
        staged.select(*KEY, "ds", "residual"), fraction), spark, "residual_forecasts")
    rebuilt = dec.power_reseasonalize(forecasts.select(*KEY, "ds", "residual"), params, labelled)
    test = forecasts.where(F.col("split") == "test").select(*KEY, "ds")
    out = rebuilt.join(test, [*KEY, "ds"]).join(
        daily.select(*KEY, "ds", F.col("y").alias("actual")), [*KEY, "ds"])
    return out.select(*KEY, F.lit("arima_residual").alias("model"),
                      F.lit(None).cast("int").alias("steps"), "ds",
                      F.col("actual").alias("y"), F.col("y").alias("yhat"),
                      F.lit(None).cast("double").alias("lower"),
                      F.lit(None).cast("double").alias("upper"))


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and MAE of the least-squares forecasts per series, model and horizon."""
    return fc.forecast_metrics(forecast_linear(spark, base_dir))


def store_metrics(spark: SparkSession, metrics: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Save metrics as a CSV sheet and read them back with codes kept as text."""
    out_dir = out_dir or work_path(spark, "metrics")
    sheets.write_sheet(metrics, out_dir)
    return sheets.read_sheet(spark, out_dir, fc.METRICS_SCHEMA)


def _params_key(params: Mapping[str, dict] | None) -> tuple:
    return tuple(sorted((m, tuple(sorted(p.items()))) for m, p in (params or {}).items()))


def stored_shifted_forecasts(spark: SparkSession, base_dir: str, fit_on: str = "train",
                             params: Mapping[str, dict] | None = None) -> DataFrame:
    """Forecasts of the five shifted models on every series and horizon, fitted once per
    input version, regressor fit and model parameters within an application."""
    key = (base_dir, common.input_version(spark, base_dir), fit_on, _params_key(params))
    return stored(spark, "shifted_forecasts", key, lambda: fc.shifted_forecasts(
        fc.supervised_pairs(feature_table(spark, base_dir, fit_on)), list(fc.SHIFTED), params))


def stored_unshifted_forecasts(spark: SparkSession, base_dir: str, fit_on: str = "train") -> DataFrame:
    """Forecasts of the two unshifted changepoint models, fitted once per input version and
    regressor fit."""
    key = (base_dir, common.input_version(spark, base_dir), fit_on)
    return stored(spark, "unshifted_forecasts", key, lambda: fc.unshifted_forecasts(
        feature_table(spark, base_dir, fit_on), list(fc.UNSHIFTED)))


def backtest_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The linear model backtested from the start of every month, to see how its coefficients
    and errors change over the years; the table is stored under ``out_dir``."""
    out_dir = out_dir or work_path(spark, "monthly_backtest")
    fc.backtest_monthly(feature_table(spark, base_dir, "all")).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(fc.MONTHLY_SCHEMA).parquet(out_dir)


def backtest_multi_step(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        params: Mapping[str, dict] | None = None, fit_on: str = "train") -> DataFrame:
    """Five shifted models on every series at 30, 60 and 90 days; stored error metrics.

    Regressors are fitted on training days, so no test value reaches them;
    ``fit_on="all"`` fits them on all days.
    """
    forecasts = stored_shifted_forecasts(spark, base_dir, fit_on, params)
    return store_metrics(spark, fc.forecast_metrics(forecasts), out_dir)


def backtest_multi_step_train_fit(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None,
                                  params: Mapping[str, dict] | None = None) -> DataFrame:
    """The five shifted models at 30, 60 and 90 days with regressors fitted on training
    days only, whatever the default; stored error metrics."""
    return backtest_multi_step(spark, base_dir, out_dir, params, fit_on="train")


def backtest_unshifted(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       fit_on: str = "train") -> DataFrame:
    """The two changepoint trend models without shift on an 80/20 split; stored metrics.

    Regressors are fitted on training days unless ``fit_on="all"``.
    """
    forecasts = stored_unshifted_forecasts(spark, base_dir, fit_on)
    return store_metrics(spark, fc.forecast_metrics(forecasts), out_dir)


def all_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                params: Mapping[str, dict] | None = None) -> DataFrame:
    """Metrics of all seven models from one feature table, stored as one CSV sheet."""
    forecasts = stored_shifted_forecasts(spark, base_dir, params=params).unionByName(
        stored_unshifted_forecasts(spark, base_dir))
    return store_metrics(spark, fc.forecast_metrics(forecasts), out_dir)


def rank_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest-MAE model per series and horizon from the stored backtest metrics."""
    return fc.rank_models(all_metrics(spark, base_dir))


def model_win_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins and win percentage of each model per measure and horizon."""
    return fc.model_win_share(rank_models(spark, base_dir))


def stored_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven models ranked on forecasts learned from training days, written once per
    input version."""
    key = (base_dir, common.input_version(spark, base_dir))
    return stored(spark, "model_ranking", key, lambda: fc.rank_all_models(
        stored_shifted_forecasts(spark, base_dir).unionByName(stored_unshifted_forecasts(spark, base_dir))))


def rank_models_train_fit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors and rank of every model per series and horizon, without look-ahead: cycles,
    patterns and trend are learned from training days only. The table is stored as a CSV sheet."""
    out_dir = out_dir or work_path(spark, "model_ranking_sheet")
    sheets.write_sheet(stored_ranking(spark, base_dir), out_dir)
    return sheets.read_sheet(spark, out_dir, fc.RANKING_SCHEMA)


def forecast_ahead(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30, 60 and 90 days after every series' last day, each horizon forecast by the
    model that backtested best on it and was then fitted on the whole series."""
    best = stored_ranking(spark, base_dir).where("rank = 1 AND steps IS NOT NULL")
    return fc.forecast_ahead(feature_table(spark, base_dir), best)
