"""Trend, decomposition and power-transform jobs: brute-force checks and laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from cosecha.operators import decomposition as dec
from cosecha.operators import kernels
from cosecha.operators import seasonality as seas
from cosecha.operators import series as series_ops
from cosecha.plans import decomposition as jobs
from cosecha.plans import seasonality as season_jobs


def _series(spark, values, start=dt.date(2020, 1, 1), heading="0801000000", measure="usd_kg"):
    rows = [(heading, measure, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "heading string, measure string, ds date, y double")


def _naive_lowess(x, y, frac, iterations=3):
    n = len(x)
    k = max(2, int(math.floor(frac * n + 1e-10)))
    robust = np.ones(n)
    fit = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            order = np.lexsort((np.arange(n), d))
            window = np.sort(order[:k])
            h = d[window].max()
            w = (1 - (d[window] / h) ** 3) ** 3 * robust[window]
            xx, yy = x[window], y[window]
            mx, my = np.average(xx, weights=w), np.average(yy, weights=w)
            sxx = np.sum(w * (xx - mx) ** 2)
            b = np.sum(w * (xx - mx) * (yy - my)) / sxx if sxx > 0 else 0.0
            fit[i] = my + b * (x[i] - mx)
        if it == iterations:
            break
        e = y - fit
        s = np.median(np.abs(e))
        r = e / (6 * s)
        robust = np.where(np.abs(r) < 1, (1 - r * r) ** 2, 0.0)
    return fit


def test_lowess_matches_brute_force():
    rng = np.random.default_rng(1)
    x = np.arange(60, dtype=float)
    y = np.sin(x / 6) + rng.normal(0, 0.3, size=60)
    y[10] += 5
    for frac in (0.2, 0.5, 1.0):
        assert np.allclose(kernels.lowess(x, y, frac), _naive_lowess(x, y, frac), atol=1e-9)


def test_lowess_keeps_a_line(spark):
    line = [2.5 + 0.3 * i for i in range(120)]
    got = sorted(dec.lowess_trend(_series(spark, line), 0.5).collect(), key=lambda r: r["ds"])
    assert np.allclose([r["trend"] for r in got], line, atol=1e-8)
    det = dec.detrend(dec.lowess_trend(_series(spark, line), 0.5)).collect()
    assert all(abs(r["additive"]) < 1e-8 for r in det)


def test_student_t_p_values():
    # Two-sided p-values of the t distribution at known points.
    assert kernels.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347, rel=1e-7)
    assert kernels.t_two_sided_p(1.0, 3) == pytest.approx(0.3910022, rel=1e-6)
    # One and two degrees of freedom have closed forms; the rest compares far tails.
    for t in (0.0, 0.3, 2.0, 50.0):
        assert kernels.t_two_sided_p(t, 1) == pytest.approx(1 - 2 * np.arctan(t) / np.pi, rel=1e-9)
        assert kernels.t_two_sided_p(t, 2) == pytest.approx(1 - t / np.sqrt(2 + t * t), rel=1e-9)
    assert kernels.t_two_sided_p(6.0, 2000) == pytest.approx(2.346e-9, rel=1e-2)
    assert kernels.t_two_sided_p(float("inf"), 5) == 0.0
    assert kernels.t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-7)
    assert kernels.pearson_p_value(1.0, 10) == 0.0


def test_trend_season_correlation_matches_numpy(spark):
    rng = np.random.default_rng(4)
    y = np.linspace(0, 5, 300) + rng.normal(0, 1, size=300)
    s = _series(spark, y)
    trend = dec.lowess_trend(s, 0.5)
    patterns = seas.seasonal_means(seas.calendar_labels(s))
    out = {r["granularity"]: r for r in dec.trend_season_correlation(trend, patterns).collect()}
    t = trend.toPandas().sort_values("ds")["trend"].to_numpy()
    pat = patterns.toPandas()
    best = None
    for g, row in out.items():
        p = pat[pat.granularity == g].sort_values("ds")["pattern"].to_numpy()
        if np.std(p) == 0:
            assert row["r"] is None
            continue
        r = np.corrcoef(t, p)[0, 1]
        assert row["r"] == pytest.approx(r, abs=1e-9)
        assert row["p_value"] == pytest.approx(kernels.pearson_p_value(r, len(t)), rel=1e-9)
        if best is None or abs(r) > abs(best[1]):
            best = (g, r)
    assert [g for g, row in out.items() if row["picked"]] == [best[0]]


def test_auto_trend_without_patterns_uses_full_fraction(spark):
    s = _series(spark, np.random.default_rng(0).normal(size=365))
    swp = s.withColumn("patterns", seas.F.array().cast("array<double>"))
    rows = dec.auto_trend(swp).collect()
    assert {r["frac"] for r in rows} == {1.0}
    assert all(r["r"] is None for r in rows)


def test_power_transform_round_trip(spark):
    rng = np.random.default_rng(9)
    y = np.cumsum(rng.normal(0, 3, size=400)) + 50
    s = _series(spark, y)
    labelled = seas.calendar_labels(s).select(*series_ops.KEY, "ds", *dec.POWER_GRANULARITIES)
    joined = series_ops.difference(s).join(labelled, [*series_ops.KEY, "ds"])
    staged = dec.power_deseasonalize(joined).cache()
    params = dec.power_parameters(staged)
    assert params.count() == 12 + 7
    resid = staged.select(*series_ops.KEY, "ds", "residual")
    back = sorted(dec.power_reseasonalize(resid, params, labelled).collect(), key=lambda r: r["ds"])
    assert not any(r["out_of_domain"] for r in back)
    assert np.allclose([r["y"] for r in back], y, rtol=1e-6, atol=1e-6)
    pdf = resid.toPandas().merge(labelled.toPandas(), on=["heading", "measure", "ds"])
    per_dow = pdf.groupby("day_in_week")["residual"].agg(["mean", "std"])
    assert np.allclose(per_dow["mean"], 0, atol=1e-9)


def dec_table(spark, base_dir):
    auto, _ = jobs.stored_decomposition(spark, base_dir)
    return auto.toPandas().set_index(["heading", "measure", "ds"])["trend"].to_dict()


def test_features_are_trend_then_selected_patterns(spark, sf001):
    feats = jobs.decompose_series(spark, sf001)
    got = feats.toPandas().set_index(["heading", "measure", "ds"])["features"]
    auto = dec_table(spark, sf001)
    # The trend first, then the label means of the selected cycles in their order.
    patterns = season_jobs.seasonal_means(spark, sf001).join(
        season_jobs.select_granularities(spark, sf001), ["heading", "measure", "granularity"]).toPandas()
    wanted = patterns.sort_values("rank").groupby(["heading", "measure", "ds"])["pattern"].agg(list)
    assert len(got) == len(auto) > 0 and len(wanted) > 0
    for key, values in got.items():
        assert np.allclose(values, [auto[key], *wanted.get(key, [])])
    auto = jobs.auto_trend(spark, sf001).collect()
    assert all(0 < r["frac"] <= 1 for r in auto)


def test_training_fit_ignores_values_after_the_training_end(spark):
    from cosecha.operators import forecasting as fc
    from cosecha.plans.decomposition import decomposition

    rng = np.random.default_rng(12)
    days = 400
    base = dt.date(2021, 1, 4)
    y = [10 + (3 if (base + dt.timedelta(d)).weekday() >= 5 else 0) + rng.normal(0, 0.2)
         for d in range(days)]
    # 370 pairs at 30 days: 296 train, whose targets end on day 325; features use the
    # first 320 days. Values from day 326 on are test targets only.
    changed = list(y[:326]) + [v * 5 + 100 for v in y[326:]]
    results = []
    for values in (y, changed):
        s = _series(spark, values, base)
        _, feats = decomposition(spark, s, resamples=99, seed=1, fit_on="train")
        out = fc.shifted_forecasts(fc.supervised_pairs(feats, steps=[30]), ["linear_regression"])
        results.append(sorted((r["ds"], round(r["yhat"], 9)) for r in out.collect()))
    assert results[0] == results[1]


def test_short_and_constant_series_decompose(spark):
    from cosecha.plans.decomposition import decomposition

    for values in ([1.0], [1.0 + d % 3 for d in range(20)], [1.1] * 120):
        auto, features = decomposition(spark, _series(spark, values), resamples=19, seed=1)
        assert auto.count() == features.count() == len(values)
    flat = _series(spark, [1.1] * 120)
    assert all(r["acf"] is None for r in series_ops.autocorrelation(flat).collect())
    found = dec.trend_season_correlation(dec.lowess_trend(flat, 0.5), seas.seasonal_means(seas.calendar_labels(flat)))
    assert all(r["r"] is None and not r["picked"] for r in found.collect())
    moments = seas.residual_moments(seas.seasonal_backfit(seas.calendar_labels(flat))).collect()
    assert all(r["kurtosis"] is None for r in moments)


def test_trends_meet_their_patterns_without_a_broadcast(spark, tmp_dir):
    _series(spark, range(400)).write.parquet(f"{tmp_dir}/days")
    daily = spark.read.parquet(f"{tmp_dir}/days")
    got = dec.trend_season_correlation(dec.lowess_trend(daily), seas.seasonal_means(seas.calendar_labels(daily)))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.where("picked").count() == 1


def test_even_days_have_the_weights_of_any_days():
    rng = np.random.default_rng(5)
    for n in (2, 3, 4, 5, 50, 301):
        x, moments, robust = np.arange(n) + 18000.0, rng.normal(size=(n, 5)), rng.random(n)
        assert kernels.evenly_spaced(x) and not kernels.evenly_spaced(np.append(x, x[-1] + 3))
        for k in range(2, n + 1):
            wide, sums = kernels._even_windows(x, k, moments)
            want_wide, want = kernels._uneven_windows(x, k, moments, 256, None)
            assert np.array_equal(wide, want_wide) and np.allclose(sums(robust), want(robust), rtol=0, atol=1e-11)
