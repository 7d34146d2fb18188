"""Forecasting: planted models are recovered, metrics and ranking follow their rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from cosecha.operators import forecasting as fc
from cosecha.operators import models
from cosecha.plans import forecasting as jobs


def _features(spark, n=200, heading="0801000000"):
    rng = np.random.default_rng(6)
    start = dt.date(2020, 1, 1)
    x1 = np.linspace(1, 3, n)
    x2 = np.sin(np.arange(n) / 7)
    y = 2.0 * x1 + 0.5 * x2
    rows = [(heading, "usd_kg", start + dt.timedelta(days=i), float(y[i]),
             [float(x1[i]), float(x2[i])]) for i in range(n)]
    del rng
    return spark.createDataFrame(rows, "heading string, measure string, ds date, y double, "
                                       "features array<double>")


def test_pairs_and_split_counts(spark):
    pairs = fc.supervised_pairs(_features(spark, 100), steps=[30])
    counts = pairs.groupBy("split").count().toPandas().set_index("split")["count"].to_dict()
    assert counts == {"train": 56, "test": 14}


def test_linear_forecast_is_exact_on_planted_lag(spark):
    feats = _features(spark)
    out = fc.shifted_forecasts(fc.supervised_pairs(feats, steps=[30]), ["linear_regression"])
    pdf = out.toPandas()
    assert len(pdf) == 34
    # The target 30 days ahead is not an exact linear function of today's features here,
    # so compare with a direct least-squares solve instead.
    f = feats.toPandas().sort_values("ds")
    x = np.array(f["features"].tolist())
    y = f["y"].to_numpy()
    xs, ys = x[:-30], y[30:]
    n_train = int(np.floor(0.8 * len(ys)))
    coef = np.linalg.lstsq(xs[:n_train], ys[:n_train], rcond=None)[0]
    assert np.allclose(np.sort(pdf["yhat"]), np.sort(xs[n_train:] @ coef))
    assert (pdf["lower"] <= pdf["yhat"]).all() and (pdf["upper"] >= pdf["yhat"]).all()


def test_metrics_rank_and_share(spark):
    rows = [("h1", "usd_kg", "gam", 30, dt.date(2020, 1, d), 1.0, 1.5, None, None) for d in (1, 2)]
    rows += [("h1", "usd_kg", "linear_regression", 30, dt.date(2020, 1, d), 1.0, 1.5, None, None)
             for d in (1, 2)]
    rows += [("h1", "usd_kg", "prophet_1", None, dt.date(2020, 1, 1), 2.0, None, None, None)]
    rows += [("h2", "usd_kg", "arima", 30, dt.date(2020, 1, 1), 3.0, 1.0, None, None)]
    f = spark.createDataFrame(rows, fc.FORECAST_SCHEMA)
    metrics = {(r["heading"], r["model"]): r for r in fc.forecast_metrics(f).collect()}
    assert metrics[("h1", "gam")]["rmse"] == pytest.approx(0.5)
    assert metrics[("h1", "prophet_1")]["n"] == 0 and metrics[("h1", "prophet_1")]["mae"] is None
    ranked = {(r["heading"], r["steps"]): r["model"]
              for r in fc.rank_models(fc.forecast_metrics(f)).collect()}
    assert ranked == {("h1", 30): "linear_regression", ("h2", 30): "arima"}
    share = fc.model_win_share(fc.rank_models(fc.forecast_metrics(f))).toPandas()
    assert share.groupby(["measure", "steps"])["percent"].sum().tolist() == [100.0]


def test_models_recover_planted_signal():
    rng = np.random.default_rng(1)
    n = 600
    x = np.column_stack([np.linspace(0, 1, n), np.sin(np.arange(n) / 5)])
    y = 3 * x[:, 0] + x[:, 1] + rng.normal(0, 0.01, n)
    for fit in (models.linear_regression, models.arima):
        yhat, _, _ = fit(x[:480], y[:480], x[480:])
        assert np.sqrt(np.mean((yhat - y[480:]) ** 2)) < 0.2, fit.__name__
    # Cyclic splines wrap at the ends of a feature's range: plant a periodic term.
    phase = (np.arange(n) % 37) / 37
    yc = 3 * x[:, 0] + np.sin(2 * np.pi * phase) + rng.normal(0, 0.01, n)
    xc = np.column_stack([x[:, 0], phase])
    yhat, _, _ = models.gam(xc[:480], yc[:480], xc[480:])
    assert np.sqrt(np.mean((yhat - yc[480:]) ** 2)) < 0.1
    yhat, _, _ = models.gradient_boosting(x[:480], y[:480], x[480:], n_trees=300, rate=0.1)
    assert np.sqrt(np.mean((yhat - y[480:]) ** 2)) < 0.6
    t = np.arange(n, dtype=float) + 18000
    trend = 0.002 * np.arange(n) + np.sin(2 * np.pi * t / 365.25)
    yhat, lo, up = models.changepoint_trend(t[:480], trend[:480], t[480:])
    assert np.sqrt(np.mean((yhat - trend[480:]) ** 2)) < 0.2


def test_boosted_tree_counts_every_row_with_equal_features():
    # The best split parts the 20 rows of the second feature's upper value from the 40 others.
    x = np.array([[0.0, 0.0]] * 30 + [[1.0, 0.0]] * 10 + [[1.0, 1.0]] * 20)
    y = np.array([1.0] * 30 + [2.0] * 10 + [9.0] * 20)
    ahead = np.array([[1.0, 1.0], [0.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    yhat, _, _ = models.gradient_boosting(x, y, ahead, n_trees=1, depth=1, rate=1.0)
    assert yhat == pytest.approx([9.0, 1.25, 1.25, 9.0])


def test_unshifted_forecasts_cover_last_fifth(spark):
    out = fc.unshifted_forecasts(_features(spark, 100), ["prophet_1", "prophet_2"]).toPandas()
    assert sorted(out.groupby("model").size().tolist()) == [20, 20]
    assert out["steps"].isna().all()
    assert pd.notna(out["yhat"]).all()


def test_all_models_are_ranked_once_per_horizon(spark):
    day = dt.date(2020, 1, 1)
    rows = [("h", "usd_kg", m, 30, day, 1.0, yhat, None, None)
            for m, yhat in (("gam", 1.5), ("linear_regression", 0.5), ("arima", 1.1), ("prophet_3", None))]
    ranked = {r["model"]: r for r in fc.rank_all_models(spark.createDataFrame(rows, fc.FORECAST_SCHEMA)).collect()}
    assert {m: r["rank"] for m, r in ranked.items()} == {"arima": 1, "linear_regression": 2, "gam": 3, "prophet_3": None}
    assert all(r["test_days"] == 1 for r in ranked.values()) and ranked["prophet_3"]["mae"] is None


def test_forecasts_beyond_the_last_day(spark):
    feats = _features(spark, 200)
    best = spark.createDataFrame([("0801000000", "usd_kg", s, m) for s, m in ((30, "linear_regression"), (60, "arima"))],
                                 "heading string, measure string, steps int, model string")
    got = fc.forecast_ahead(feats, best).toPandas().sort_values(["steps", "ds"])
    last = dt.date(2020, 1, 1) + dt.timedelta(days=199)
    for steps, part in got.groupby("steps"):
        assert list(part["ds"]) == [last + dt.timedelta(days=i + 1) for i in range(steps)]
        assert (part["lower"] <= part["yhat"]).all() and (part["yhat"] <= part["upper"]).all()
    # Least squares on all pairs, from the features of the last 30 days.
    f = feats.toPandas().sort_values("ds")
    x, y = np.array(f["features"].tolist()), f["y"].to_numpy()
    coef = np.linalg.lstsq(x[:-30], y[30:], rcond=None)[0]
    assert np.allclose(got[got["steps"] == 30]["yhat"], x[-30:] @ coef)


def test_a_series_too_short_to_train_has_no_errors(spark):
    out = fc.unshifted_forecasts(_features(spark, 1)).toPandas()
    assert len(out) == 2 and out["yhat"].isna().all()


def test_monthly_coefficients_equal_direct_fits(spark):
    rng = np.random.default_rng(5)
    days = pd.date_range("2020-01-15", periods=700)
    season = np.sin(np.arange(700) / 58)
    x = np.column_stack([np.linspace(50, 90, 700), season, 2 * season, rng.normal(size=700)])  # two are collinear
    y = x @ [1, 2, 0, 3] + rng.normal(size=700)
    rows = [("h", "usd_kg", d.date(), float(v), f.tolist()) for d, v, f in zip(days, y, x)] + [("short", "usd_kg", days[0].date(), 1.0, [1.0])]
    table = spark.createDataFrame(rows, "heading string, measure string, ds date, y double, features array<double>")
    got = fc.backtest_monthly(table, steps=(30, 60), least=200).toPandas()
    assert set(got["heading"]) == {"h"} and not got.duplicated(["steps", "month"]).any()
    for r in got.itertuples():
        month, ahead = pd.Timestamp(r.month), pd.Timedelta(r.steps, "D")
        train = np.flatnonzero((days + ahead < month) & (days + ahead <= days[-1]))
        test = np.flatnonzero((days >= month) & (days < month + pd.offsets.MonthBegin()) & (days + ahead <= days[-1]))
        direct = np.linalg.lstsq(x[train], y[train + r.steps], rcond=None)[0]
        error = x[test] @ direct - y[test + r.steps]
        assert (r.train_pairs, r.test_pairs) == (len(train), len(test)) and len(train) >= 200
        np.testing.assert_allclose(r.coefficients, direct, rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose([r.rmse, r.mae], [np.sqrt(np.mean(error**2)), np.abs(error).mean()], rtol=1e-8)
    assert (got["steps"] == 30).sum() == 15


def test_stored_metrics_read_back(spark, tmp_dir):
    rows = [("0704110000", "usd_kg", "gam", 30, 120, 1 / 3, 1e-12), ("0812400000", "net_weight", "arima", 90, 0, None, None)]
    metrics = spark.createDataFrame(rows, fc.METRICS_SCHEMA)
    assert sorted(map(tuple, jobs.store_metrics(spark, metrics, f"{tmp_dir}/metrics").collect())) == rows
