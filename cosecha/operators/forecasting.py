"""Backtests of forecasting models over every series at once.

Supervised pairs (features on day t, value on day t + steps) and the chronological split
are built with Spark windows. Each (series, horizon, model) group is then one fit in a
grouped pandas stage; groups are hash-partitioned on that key first, so costly fits of
small groups are spread over tasks instead of being merged by adaptive coalescing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cosecha.operators import models
from cosecha.operators.series import DEFAULT_STEPS, KEY, chrono_split, horizon_shift
from cosecha.session import spread_groups

FORECAST_SCHEMA = ("heading string, measure string, model string, steps int, ds date, "
                   "y double, yhat double, lower double, upper double")
RANKING_SCHEMA = ("heading string, measure string, steps int, model string, test_days long, "
                  "rmse double, mae double, rank int")
METRICS_SCHEMA = ("heading string, measure string, model string, steps int, n long, "
                  "rmse double, mae double")

# Order in which models are listed; it also breaks ties between equal errors.
MODEL_ORDER = ("linear_regression", "gam", "prophet_3", "arima", "gradient_boosting",
               "prophet_1", "prophet_2")
SHIFTED = ("linear_regression", "gam", "prophet_3", "arima", "gradient_boosting")
UNSHIFTED = ("prophet_1", "prophet_2")
DEFAULT_FRACTION = 0.8


def _day_numbers(ds: pd.Series) -> np.ndarray:
    return pd.to_datetime(ds).to_numpy("datetime64[D]").astype(np.int64).astype(float)


def _matrix(col: pd.Series) -> np.ndarray:
    rows = [np.asarray(v, float) for v in col]
    width = max((len(r) for r in rows), default=0)
    return np.array(rows).reshape(len(rows), width)


def _lagged_changepoint(x_train, y_train, x_test, t_train, t_test, **params):
    return models.changepoint_trend(t_train, y_train, t_test, x_train, x_test, yearly=False,
                                    **params)


SHIFTED_FITS = {**models.SHIFTED_MODELS, "prophet_3": _lagged_changepoint}


def supervised_pairs(features: DataFrame, steps: Sequence[int] = DEFAULT_STEPS,
                     fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Pairs of features on day ``ds`` with the value ``steps`` days later, split into the
    first ``floor(fraction * n)`` training pairs and the rest for testing."""
    return chrono_split(horizon_shift(features, steps, extra=["features"]), fraction)


def shifted_forecasts(pairs: DataFrame, names: Sequence[str] = SHIFTED,
                      params: Mapping[str, dict] | None = None) -> DataFrame:
    """Fit every model in ``names`` on every (series, horizon) and forecast its test pairs.

    Output rows are test pairs: ``ds`` is the target day, ``y`` its value, ``yhat`` and the
    95% interval (null for models without one).
    """
    unknown = set(names) - set(SHIFTED_FITS)
    if unknown:
        raise ValueError(f"unknown models {sorted(unknown)}")
    return fit_pairs(pairs.withColumn("model", F.explode(F.array(*[F.lit(m) for m in names]))), params)


def fit_pairs(pairs: DataFrame, params: Mapping[str, dict] | None = None) -> DataFrame:
    """Fit each (series, horizon, ``model``) on its training pairs and forecast the others."""
    params = dict(params or {})
    tagged = spread_groups(pairs.select(*KEY, "steps", "model", "ds", "target_ds", "target_y",
                                        "features", "split"), [*KEY, "steps", "model"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        name = pdf["model"].iat[0]
        if test.empty:
            return pd.DataFrame(columns=["heading", "measure", "model", "steps", "ds", "y",
                                         "yhat", "lower", "upper"])
        x_train, x_test = _matrix(train["features"]), _matrix(test["features"])
        y_train = train["target_y"].to_numpy(float)
        if len(train) == 0:
            yhat, lo, up = np.full(len(test), np.nan), None, None
        else:
            yhat, lo, up = SHIFTED_FITS[name](
                x_train, y_train, x_test, t_train=_day_numbers(train["target_ds"]),
                t_test=_day_numbers(test["target_ds"]), **params.get(name, {}))
        return pd.DataFrame({
            "heading": test["heading"].to_numpy(), "measure": test["measure"].to_numpy(),
            "model": name, "steps": test["steps"].astype("int32").to_numpy(),
            "ds": test["target_ds"].to_numpy(), "y": test["target_y"].to_numpy(float),
            "yhat": np.asarray(yhat, float),
            "lower": None if lo is None else np.asarray(lo, float),
            "upper": None if up is None else np.asarray(up, float)})

    return tagged.groupBy(*KEY, "steps", "model").applyInPandas(fit, FORECAST_SCHEMA)


def unshifted_forecasts(features: DataFrame, names: Sequence[str] = UNSHIFTED,
                        fraction: float = DEFAULT_FRACTION,
                        params: Mapping[str, dict] | None = None) -> DataFrame:
    """Changepoint-trend forecasts of the last ``1 - fraction`` of every series' days,
    fitted on the days before: ``prophet_1`` with yearly seasonality and no regressors,
    ``prophet_2`` with the seasonal patterns (features without the trend) as regressors."""
    params = dict(params or {})
    w = Window.partitionBy(*KEY)
    split = features.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy("ds"))).withColumn(
        "split", F.when(F.col("_r") <= F.floor(F.col("_n") * F.lit(fraction)), "train")
        .otherwise("test")).drop("_n", "_r")
    tagged = split.withColumn("model", F.explode(F.array(*[F.lit(m) for m in names])))
    tagged = spread_groups(tagged, [*KEY, "model"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        name = pdf["model"].iat[0]
        if test.empty:
            return pd.DataFrame(columns=["heading", "measure", "model", "steps", "ds", "y",
                                         "yhat", "lower", "upper"])
        t_train, t_test = _day_numbers(train["ds"]), _day_numbers(test["ds"])
        if train.empty:
            yhat, lo, up = np.full(len(test), np.nan), None, None
        elif name == "prophet_1":
            yhat, lo, up = models.changepoint_trend(t_train, train["y"].to_numpy(float), t_test,
                                                    yearly=True, **params.get(name, {}))
        else:
            xtr = _matrix(train["features"])[:, 1:]
            xte = _matrix(test["features"])[:, 1:]
            yhat, lo, up = models.changepoint_trend(t_train, train["y"].to_numpy(float), t_test,
                                                    xtr, xte, yearly=False,
                                                    **params.get(name, {}))
        return pd.DataFrame({
            "heading": test["heading"].to_numpy(), "measure": test["measure"].to_numpy(),
            "model": name, "steps": pd.array([None] * len(test), dtype="Int32"),
            "ds": test["ds"].to_numpy(), "y": test["y"].to_numpy(float), "yhat": yhat,
            "lower": lo, "upper": up})

    return tagged.groupBy(*KEY, "model").applyInPandas(fit, FORECAST_SCHEMA)


def future_pairs(features: DataFrame, steps: Sequence[int] = DEFAULT_STEPS) -> DataFrame:
    """Every pair of a series for training, and its last ``steps`` days as the pairs to
    forecast: the features of day t stand for the unknown value ``steps`` days later."""
    known = horizon_shift(features, steps, extra=["features"]).withColumn("split", F.lit("train"))
    left = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("ds")))
    ahead = features.withColumn("left", left).withColumn("steps", F.explode(F.array(*[F.lit(int(s)) for s in steps])))
    ahead = ahead.where(F.col("left") <= F.col("steps")).select(
        *KEY, "steps", "ds", "y", "features", F.date_add("ds", F.col("steps")).alias("target_ds"),
        F.lit(None).cast("double").alias("target_y"), F.lit("test").alias("split"))
    return known.unionByName(ahead)


def forecast_ahead(features: DataFrame, ranked: DataFrame) -> DataFrame:
    """Forecast every series beyond its last day, each horizon with its best model.

    ``ranked`` names one ``model`` per series and ``steps``; series and horizons without one
    give no rows. Models learn from all pairs, none held back.
    """
    best = ranked.select(*KEY, "steps", "model")
    chosen = future_pairs(features).join(best, [*KEY, "steps"])
    return fit_pairs(chosen).select(*KEY, "steps", "ds", "model", "yhat", "lower", "upper")


def residual_forecasts(residuals: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Forecast deseasonalised residuals of every series with ARIMA(1,1,1): the first
    ``fraction`` of days train, the rest are forecast from the end of training. Returns
    ``(heading, measure, ds, residual, split)`` with training residuals kept and test
    residuals replaced by their forecasts, ready to be rebuilt into levels."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        r = pdf["residual"].to_numpy(float)
        n_train = int(np.floor(len(r) * fraction))
        out = r.copy()
        if 3 <= n_train < len(r):
            d = np.diff(r[:n_train])
            phi, theta, _, e_last = models.fit_arma11(d)
            h = np.arange(1, len(r) - n_train + 1)
            d_fc = phi ** h * d[-1] + phi ** (h - 1) * theta * e_last
            out[n_train:] = r[n_train - 1] + np.cumsum(d_fc)
        split = np.where(np.arange(len(r)) < n_train, "train", "test")
        return pd.DataFrame({"heading": pdf["heading"], "measure": pdf["measure"],
                             "ds": pdf["ds"], "residual": out, "split": split})

    return spread_groups(residuals, KEY).groupBy(*KEY).applyInPandas(
        fit, "heading string, measure string, ds date, residual double, split string")


def _error() -> Column:
    return F.when(F.col("y").isNotNull() & F.col("yhat").isNotNull(), F.col("y") - F.col("yhat"))


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """RMSE and MAE of forecasts over rows with both ``y`` and ``yhat``, per series, model
    and horizon (a null horizon is its own group)."""
    e = _error()
    return forecasts.groupBy(*KEY, "model", "steps").agg(
        F.count(e).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


def rank_all_models(forecasts: DataFrame, order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """Errors of every model over its test days, and its rank per series and horizon.

    Lower mean absolute error ranks first and ties keep ``order``; a model that could not
    be fitted has neither errors nor a rank.
    """
    error = _error()
    mae = F.avg(F.abs(error))
    scored = forecasts.groupBy(*KEY, "steps", "model").agg(
        F.count(F.lit(1)).alias("test_days"),
        F.greatest(F.sqrt(F.avg(error * error)), mae).alias("rmse"), mae.alias("mae"))
    ordinal = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    place = F.row_number().over(Window.partitionBy(*KEY, "steps").orderBy(F.asc_nulls_last("mae"), ordinal))
    return scored.withColumn("rank", F.when(F.col("mae").isNotNull(), place))


def rank_models(metrics: DataFrame, order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """The lowest-MAE model per series and horizon; ties go to the model listed first."""
    ordinal = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    w = Window.partitionBy(*KEY, "steps").orderBy("mae", ordinal)
    ranked = metrics.where(F.col("mae").isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select(*KEY, "steps", "model", "mae", "rmse")


def model_win_share(ranked: DataFrame) -> DataFrame:
    """How many series each model wins, and its percentage, per measure and horizon."""
    wins = ranked.groupBy("measure", "steps", "model").agg(F.count(F.lit(1)).alias("wins"))
    total = F.sum("wins").over(Window.partitionBy("measure", "steps"))
    return wins.select("measure", "steps", "model", "wins",
                       (F.col("wins") * 100.0 / total).alias("percent"))


MONTHLY_SCHEMA = ("heading string, measure string, steps int, month date, train_pairs long, test_pairs long, "
                  "coefficients array<double>, rmse double, mae double")


def backtest_monthly(features: DataFrame, steps: Sequence[int] = DEFAULT_STEPS, least: int = 365) -> DataFrame:
    """The least-squares model of every series and horizon, fitted anew before each month.

    Pairs whose later day lies before the month train, and those whose earlier day lies in it
    test; months with fewer than ``least`` training pairs or no test pair are left out. Nothing is
    refitted from raw days: a month's pairs are folded into the triangular factor of all earlier
    ones, which has a row per feature and determines the same least-norm coefficients.
    """
    pairs = horizon_shift(features, steps, extra=["features"])
    return spread_groups(pairs, [*KEY, "steps"]).groupBy(*KEY, "steps").applyInPandas(
        lambda group: _monthly_fits(group, least), MONTHLY_SCHEMA)


def _monthly_fits(pairs: pd.DataFrame, least: int) -> pd.DataFrame:
    pairs = pairs.sort_values("ds")
    x, y = _matrix(pairs["features"]), pairs["target_y"].to_numpy(float)
    day, later = (pd.to_datetime(pairs[c]).to_numpy("datetime64[M]") for c in ("ds", "target_ds"))
    folded, factor, out = 0, np.zeros((0, x.shape[1] + 1)), []
    for month in np.unique(day):
        known, first, end = np.searchsorted(later, month), *np.searchsorted(day, [month, month + 1])
        factor = np.linalg.qr(np.vstack([factor, np.column_stack([x[folded:known], y[folded:known]])]), mode="r")
        folded = known
        if known < least:
            continue
        cutoff = np.finfo(float).eps * max(known, x.shape[1])
        coefficients = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=cutoff)[0]
        error = x[first:end] @ coefficients - y[first:end]
        out.append((*pairs.iloc[0][[*KEY, "steps"]], month.astype("datetime64[D]").item(), known, end - first, coefficients,
                    np.sqrt(np.mean(error**2)), np.mean(np.abs(error))))
    return pd.DataFrame(out, columns=[column.split()[0] for column in MONTHLY_SCHEMA.split(", ")])
