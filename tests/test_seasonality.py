"""Calendar labels and seasonality jobs: expected-result SQL, brute-force checks and laws."""

from __future__ import annotations

import datetime as dt
import itertools
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cosecha.functions import calendar
from cosecha.operators import kernels
from cosecha.operators import seasonality as seas
from cosecha.plans import seasonality as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.calendar_labels, jobs.CALENDAR_LABELS_SQL),
    (jobs.granularity_priority, jobs.GRANULARITY_PRIORITY_SQL),
    (jobs.label_histograms, jobs.LABEL_HISTOGRAMS_SQL),
    (jobs.max_js_distance, jobs.MAX_JS_DISTANCE_SQL),
    (jobs.seasonal_means, jobs.SEASONAL_MEANS_SQL),
    (jobs.label_quantiles, jobs.LABEL_QUANTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001, rel=1e-9, abs_=1e-9)


def _series(spark, values, start=dt.date(2020, 1, 1), heading="0801000000", measure="usd_kg"):
    rows = [(heading, measure, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "heading string, measure string, ds date, y double")


def test_calendar_edge_dates(spark):
    s = _series(spark, [1.0], start=dt.date(2021, 1, 1)).unionByName(
        _series(spark, [1.0], start=dt.date(2023, 5, 29)))
    got = {r["ds"]: r for r in seas.calendar_labels(s).collect()}
    assert got[dt.date(2021, 1, 1)]["week_in_month"] == 5
    assert got[dt.date(2021, 1, 1)]["week_in_year"] == 53
    assert got[dt.date(2023, 5, 29)]["week_in_month"] == 1
    months = _series(spark, [0] * 181, start=dt.date(2022, 1, 1))
    parity = {(r["month_in_year"], r["quarter_in_semester"])
              for r in seas.calendar_labels(months).collect()}
    assert parity == {(1, 1), (2, 2), (3, 1), (4, 2), (5, 1), (6, 2)}


def test_bins_match_numpy_histogram():
    rng = np.random.default_rng(3)
    y = np.round(rng.normal(size=500), 2)
    ids = kernels.bin_ids(y, y.min(), y.max())
    counts, _ = np.histogram(y, bins=10, range=(y.min(), y.max()))
    assert np.array_equal(np.bincount(ids, minlength=10), counts)


def test_spark_bins_match_kernel(spark):
    rng = np.random.default_rng(5)
    y = np.round(rng.uniform(0, 7, size=300), 3)
    df = spark.createDataFrame(pd.DataFrame({"y": y}))
    lo, hi = float(y.min()), float(y.max())
    got = [r["b"] for r in df.select(seas.bin_index(F.col("y"), F.lit(lo), F.lit(hi)).alias("b"))
           .collect()]
    assert np.array_equal(np.array(got) - 1, kernels.bin_ids(y, lo, hi))


def test_js_distance_identical_and_disjoint():
    same = np.array([[0.5, 0.5] + [0] * 8, [0.5, 0.5] + [0] * 8])
    apart = np.array([[1.0] + [0] * 9, [0] * 9 + [1.0]])
    assert kernels.max_js_distance(same) == pytest.approx(0.0)
    assert kernels.max_js_distance(apart) == pytest.approx(1.0)


def test_permutation_p_value_near_exact():
    # Brute force over all distinct label assignments of a tiny series.
    y = np.array([1.0, 2.0, 3.0, 10.0, 11.0, 12.0])
    labels = np.array([0, 0, 0, 1, 1, 1])
    stat, p = kernels.permutation_test(labels, y, 2000, seed=1)
    bins = kernels.bin_ids(y, y.min(), y.max())
    observed = kernels.max_js_distance(kernels.label_probabilities(labels, bins, 2))
    hits = total = 0
    for perm in itertools.permutations(range(6)):
        b = bins[list(perm)]
        s = kernels.max_js_distance(kernels.label_probabilities(labels, b, 2))
        hits += s >= observed - 1e-12
        total += 1
    assert stat == pytest.approx(observed)
    assert abs(p - hits / total) < 0.07


def test_resamples_reaching_a_distance_match_all_pairs():
    # Labels of very different sizes, and distances on both sides of what the resamples reach.
    rng = np.random.default_rng(4)
    days = np.array([2, 3, 40, 41, 200])
    bins = rng.integers(0, 10, days.sum())
    labels = np.repeat(np.arange(5), days)
    prob = np.array([kernels.label_probabilities(labels, rng.permutation(bins), 5) for _ in range(200)])
    furthest = kernels.max_js_distance(prob)
    pooled = np.bincount(bins, minlength=10) / len(bins)
    for distance in (0.0, *np.quantile(furthest, [0.1, 0.5, 0.9]) + 1e-6, 1.1):
        assert np.array_equal(kernels.reach_js_distance(prob, pooled, distance), furthest >= distance)


def test_planted_weekday_cycle_is_detected(spark):
    rng = np.random.default_rng(11)
    days = 28 * 12
    base = dt.date(2021, 1, 4)
    y = [(5.0 if (base + dt.timedelta(d)).weekday() >= 5 else 1.0) + rng.normal(0, 0.1)
         for d in range(days)]
    flat = [7.0] * days
    s = _series(spark, y, base, heading="0801000000").unionByName(
        _series(spark, flat, base, heading="0802000000"))
    tests = {(r["heading"], r["granularity"]): r for r in
             seas.seasonality_test(seas.calendar_labels(s), resamples=200, seed=3).collect()}
    assert tests[("0801000000", "day_in_week")]["p_value"] < 0.01
    assert tests[("0802000000", "day_in_week")]["p_value"] == 1.0
    assert tests[("0802000000", "day_in_week")]["statistic"] == 0.0
    again = {(r["heading"], r["granularity"]): r["p_value"] for r in
             seas.seasonality_test(seas.calendar_labels(s.repartition(3)), resamples=200,
                                   seed=3).collect()}
    assert all(again[k] == v["p_value"] for k, v in tests.items())


def test_quantile_normalize_matches_normal_quantiles(spark):
    values = [3.0, 1.0, 2.0, 2.0, 5.0, 8.0, 13.0]
    out = sorted(seas.quantile_normalize(_series(spark, values)).collect(), key=lambda r: r["ds"])
    n = len(values)
    ranks = pd.Series(values).rank(method="average").to_numpy()
    for r, rank in zip(out, ranks):
        u = min(max((rank - 1) / (n - 1), 1e-7), 1 - 1e-7)
        want = 0.0 if u == 0.5 else statistics.NormalDist().inv_cdf(u)
        assert r["z"] == pytest.approx(want, abs=1e-6)
    const = seas.quantile_normalize(_series(spark, [4.0] * 5)).collect()
    assert all(r["z"] == 0.0 for r in const)


def test_backfit_law_and_residual_moments(spark):
    rng = np.random.default_rng(2)
    y = rng.normal(10, 2, size=400)
    labelled = seas.calendar_labels(_series(spark, y))
    fit = seas.seasonal_backfit(labelled).toPandas()
    by_day = fit.groupby("ds").agg(p=("pattern", "sum"), e=("residual", "first"))
    expected = pd.Series(y, index=sorted(by_day.index))
    assert np.allclose(by_day["p"] + by_day["e"], expected.to_numpy())
    mom = seas.residual_moments(seas.seasonal_backfit(labelled)).collect()[0]
    e = by_day["e"].to_numpy()
    assert mom["n"] == 400
    assert mom["std"] == pytest.approx(e.std(), rel=1e-9)
    m2 = ((e - e.mean()) ** 2).mean()
    assert mom["kurtosis"] == pytest.approx(((e - e.mean()) ** 4).mean() / m2 ** 2 - 3, rel=1e-6)


def test_seasonal_regression_matches_lstsq(spark):
    rng = np.random.default_rng(8)
    y = rng.normal(5, 1, size=200)
    labelled = seas.calendar_labels(_series(spark, y))
    patterns = seas.seasonal_means(labelled, seas.BACKFIT_GRANULARITIES)
    got = {r["granularity"]: r for r in seas.seasonal_regression(patterns, labelled).collect()}
    pdf = patterns.toPandas().pivot(index="ds", columns="granularity", values="pattern").sort_index()
    x = pdf[list(seas.BACKFIT_GRANULARITIES)].to_numpy()
    coef, res, *_ = np.linalg.lstsq(x, y, rcond=None)
    for g, c in zip(seas.BACKFIT_GRANULARITIES, coef):
        assert got[g]["coefficient"] == pytest.approx(c, rel=1e-8)
    assert got["month_in_year"]["rss"] == pytest.approx(float(((y - x @ coef) ** 2).sum()))


def test_candidate_list_is_subset():
    assert set(calendar.CANDIDATES) <= set(calendar.GRANULARITIES)


def test_residual_autocorrelation_laws(spark, sf001):
    from cosecha.plans import seasonality as jobs

    rows = jobs.residual_autocorrelation(spark, sf001).collect()
    assert {r["form"] for r in rows} == {"residual", "detrended"}
    for r in rows:
        assert r["acf"] is None or abs(r["acf"]) <= 1 + 1e-9
        assert r["lag"] or r["acf"] is None or abs(r["acf"] - 1) < 1e-9


def test_selection_keeps_significant_cycles_in_priority_order(spark):
    tests = spark.createDataFrame([("h", "usd_kg", g, 0.5, p) for g, p in (
        ("day_in_week", 0.001), ("month_in_year", 0.049), ("week_in_year", 0.05), ("day_in_month", 0.01))],
        "heading string, measure string, granularity string, statistic double, p_value double")
    priority = spark.createDataFrame([("h", "usd_kg", g, i) for i, g in enumerate(
        ("semester_in_year", "day_in_week", "month_in_year", "day_in_month", "week_in_year"), 1)],
        "heading string, measure string, granularity string, priority int")
    got = seas.select_granularities(tests, priority, 0.05).orderBy("rank").collect()
    assert [(r["granularity"], r["rank"]) for r in got] == [("day_in_week", 1), ("month_in_year", 2), ("day_in_month", 3)]


def test_days_of_all_series_are_not_broadcast(spark, tmp_dir):
    _series(spark, range(400)).write.parquet(f"{tmp_dir}/days")
    labelled = seas.calendar_labels(spark.read.parquet(f"{tmp_dir}/days"))
    distances = seas.max_js_distance(seas.label_histograms(labelled))
    assert "Broadcast" not in distances._jdf.queryExecution().executedPlan().toString()
    assert distances.count() == len(calendar.CANDIDATES)


def test_histograms_are_counted_without_a_broadcast(spark, tmp_dir):
    _series(spark, [0, 1, 9, 10] * 7).write.parquet(f"{tmp_dir}/days")
    got = seas.label_histograms(seas.calendar_labels(spark.read.parquet(f"{tmp_dir}/days")), ["month_in_year"])
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
    shares = {1: 0.25, 2: 0.25, 10: 0.5}
    assert {r["bin"]: r["probability"] for r in got.collect()} == {b: shares.get(b, 0) for b in range(1, 11)}
