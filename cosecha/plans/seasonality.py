"""Jobs that label series days with calendar cycles and test and extract seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cosecha.functions import calendar
from cosecha.operators import decomposition as dec
from cosecha.operators import seasonality as seas
from cosecha.operators import series as series_ops
from cosecha.operators.series import KEY
from cosecha.plans import common
from cosecha.session import materialize, stored


def labelled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily series with their sixteen calendar labels."""
    return seas.calendar_labels(common.stored_daily(spark, base_dir))


def calendar_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of every daily series with its sixteen calendar cycle labels."""
    return labelled_series(spark, base_dir)


def granularity_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen granularities of every series ranked by distinct labels."""
    return seas.granularity_priority(labelled_series(spark, base_dir))


def label_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-bin probability vector of every kept label of the twelve candidate cycles."""
    return seas.label_histograms(labelled_series(spark, base_dir))


def max_js_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest Jensen-Shannon distance between labels, per series and cycle."""
    return seas.max_js_distance(seas.label_histograms(labelled_series(spark, base_dir)))


def stored_tests(spark: SparkSession, base_dir: str, resamples: int = seas.DEFAULT_RESAMPLES,
                 seed: int = seas.DEFAULT_SEED) -> DataFrame:
    """Seasonality tests of all days of every series, written once per input version and
    parameters within an application and shared with the decomposition."""
    key = (base_dir, common.input_version(spark, base_dir), resamples, seed)
    return stored(spark, "seasonality_tests", key,
                  lambda: seas.seasonality_test(labelled_series(spark, base_dir), resamples, seed))


def seasonality_test(spark: SparkSession, base_dir: str,
                     resamples: int = seas.DEFAULT_RESAMPLES,
                     seed: int = seas.DEFAULT_SEED) -> DataFrame:
    """Permutation test of seasonality per series and candidate cycle."""
    return stored_tests(spark, base_dir, resamples, seed)


def select_granularities(spark: SparkSession, base_dir: str,
                         alpha: float = seas.DEFAULT_ALPHA,
                         resamples: int = seas.DEFAULT_RESAMPLES,
                         seed: int = seas.DEFAULT_SEED) -> DataFrame:
    """Significant calendar cycles of every series, in priority order."""
    labelled = labelled_series(spark, base_dir)
    tests = stored_tests(spark, base_dir, resamples, seed)
    return seas.select_granularities(tests, seas.granularity_priority(labelled), alpha)


def select_granularities_exploration(spark: SparkSession, base_dir: str,
                                     alpha: float = 0.01, resamples: int = 1000,
                                     seed: int = seas.DEFAULT_SEED) -> DataFrame:
    """The exploratory selection of seasonal cycles: tests on normal scores, which a few
    extreme days can't dominate, a stricter level (0.01), 1,000 resamples, and cycles ranked
    with the most distinct labels first."""
    labelled = labelled_series(spark, base_dir)
    scores = seas.quantile_normalize(common.stored_daily(spark, base_dir)).select(*KEY, "ds", F.col("z").alias("y"))
    tests = materialize(seas.seasonality_test(seas.calendar_labels(scores), resamples, seed), spark, "exploration_tests")
    return seas.select_granularities(tests, seas.granularity_priority(labelled, descending=True),
                                     alpha)


def quantile_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal scores of every series through its empirical distribution."""
    return seas.quantile_normalize(common.stored_daily(spark, base_dir))


def seasonal_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-mean seasonal patterns of every series for the twelve candidate cycles."""
    return seas.seasonal_means(labelled_series(spark, base_dir))


def label_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of every series within each label of the candidate cycles."""
    return seas.label_quantiles(labelled_series(spark, base_dir))


def seasonal_backfit(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Back-fitted month and weekday patterns of every series, with the residual."""
    return seas.seasonal_backfit(labelled_series(spark, base_dir), rounds=rounds)


def residual_autocorrelation(spark: SparkSession, base_dir: str, frac: float = 0.5) -> DataFrame:
    """Autocorrelation of every series' back-fitted residual (``form`` is ``residual``), and
    of that residual less its own trend (``detrended``). Both are null if nothing but
    rounding is left."""
    daily = common.stored_daily(spark, base_dir)
    size = daily.groupBy(*KEY).agg(F.max(F.abs("y")).alias("size"))
    rest = seas.seasonal_backfit(seas.calendar_labels(daily)).groupBy(*KEY, "ds").agg(F.first("residual").alias("y"))
    rest = materialize(rest, spark, "residuals")
    whole = Window.partitionBy(*KEY)
    out = []
    for form, values in (("residual", rest), ("detrended", dec.lowess_trend(rest, frac).withColumn("y", F.col("y") - F.col("trend")))):
        spread = F.max("y").over(whole) - F.min("y").over(whole)
        flat = values.select(*KEY, "ds", "y", spread.alias("spread")).join(size, KEY).withColumn(
            "y", F.when(F.col("spread") > 1e-9 * F.col("size"), F.col("y")).otherwise(0.0))
        found = series_ops.autocorrelation(flat)
        out.append(found.select(*KEY, F.lit(form).alias("form"), "lag", "acf", F.when(F.col("acf").isNotNull(), F.col("band")).alias("band")))
    return out[0].unionByName(out[1])


def residual_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, standard deviation and excess kurtosis of each back-fitted residual."""
    return seas.residual_moments(seas.seasonal_backfit(labelled_series(spark, base_dir)))


def seasonal_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares scaling of month and weekday label-mean patterns per series."""
    labelled = labelled_series(spark, base_dir)
    patterns = seas.seasonal_means(labelled, seas.BACKFIT_GRANULARITIES)
    return seas.seasonal_regression(patterns, labelled)


# --- expected-result SQL ------------------------------------------------------------------------

_LABELS = ",\n".join([
    "CAST(year(ds) AS INTEGER) AS year",
    "CAST(CASE WHEN month(ds) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semester_in_year",
    "CAST(quarter(ds) AS INTEGER) AS quarter_in_year",
    "CAST(month(ds) AS INTEGER) AS month_in_year",
    "CAST((month(ds) - 1) % 6 + 1 AS INTEGER) AS month_in_semester",
    "CAST((month(ds) - 1) % 3 + 1 AS INTEGER) AS month_in_quarter",
    "CAST(CASE WHEN month(ds) % 2 = 1 THEN 1 ELSE 2 END AS INTEGER) AS quarter_in_semester",
    "CAST(dayofyear(ds) AS INTEGER) AS day_in_year",
    "CAST(ds - make_date(year(ds), CASE WHEN month(ds) <= 6 THEN 1 ELSE 7 END, 1) + 1 AS INTEGER)"
    " AS day_in_semester",
    "CAST(ds - CAST(date_trunc('quarter', ds) AS DATE) + 1 AS INTEGER) AS day_in_quarter",
    "CAST(day(ds) AS INTEGER) AS day_in_month",
    "CAST(isodow(ds) AS INTEGER) AS day_in_week",
    "CAST(weekofyear(ds) AS INTEGER) AS week_in_year",
    "CAST((t - make_date(year(t), CASE WHEN month(t) <= 6 THEN 1 ELSE 7 END, 1)) // 7 + 1"
    " AS INTEGER) AS week_in_semester",
    "CAST((t - CAST(date_trunc('quarter', t) AS DATE)) // 7 + 1 AS INTEGER) AS week_in_quarter",
    "CAST((t - CAST(date_trunc('month', t) AS DATE)) // 7 + 1 AS INTEGER) AS week_in_month",
])

LABELLED_CTE = common.SERIES_CTE + """,
with_t AS (SELECT *, CAST(ds + (4 - isodow(ds)) * INTERVAL 1 DAY AS DATE) AS t FROM series),
labelled AS (SELECT heading, measure, ds, y,
""" + _LABELS + """
FROM with_t),
long_labels AS (
    UNPIVOT (SELECT heading, measure, ds, y, """ + ", ".join(calendar.CANDIDATES) + """ FROM labelled)
    ON """ + ", ".join(calendar.CANDIDATES) + """ INTO NAME granularity VALUE label
)"""

CALENDAR_LABELS_SQL = "WITH " + LABELLED_CTE + "\nSELECT * FROM labelled"

GRANULARITY_PRIORITY_SQL = "WITH " + LABELLED_CTE + """,
all_long AS (
    UNPIVOT (SELECT heading, measure, ds, """ + ", ".join(calendar.GRANULARITIES) + """ FROM labelled)
    ON """ + ", ".join(calendar.GRANULARITIES) + """ INTO NAME granularity VALUE label
),
ordinals AS (SELECT unnest(""" + str(list(calendar.GRANULARITIES)) + """) AS granularity,
                    generate_subscripts(""" + str(list(calendar.GRANULARITIES)) + """, 1) AS ordinal),
counts AS (SELECT heading, measure, granularity, count(DISTINCT label) AS labels
           FROM all_long GROUP BY ALL)
SELECT c.heading, c.measure, c.granularity, c.labels,
       CAST(row_number() OVER (PARTITION BY c.heading, c.measure ORDER BY c.labels, o.ordinal)
            AS INTEGER) AS priority
FROM counts c JOIN ordinals o ON c.granularity = o.granularity"""

_HISTOGRAM_CTE = LABELLED_CTE + """,
kept AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY heading, measure, granularity, label) AS days
                   FROM long_labels) WHERE days >= 2
),
ranged AS (
    SELECT *, min(y) OVER c AS lo, max(y) OVER c AS hi, (max(y) OVER c - min(y) OVER c) / 10 AS w
    FROM kept WINDOW c AS (PARTITION BY heading, measure, granularity)
),
b0 AS (SELECT *, CASE WHEN hi > lo THEN least(greatest(floor((y - lo) / w), 0), 9) END AS r
       FROM ranged),
b1 AS (SELECT *, CASE WHEN y < lo + r * w THEN r - 1 ELSE r END AS r1 FROM b0),
b2 AS (SELECT *, CASE WHEN hi > lo
                      THEN least(greatest(CASE WHEN y >= lo + (r1 + 1) * w AND r1 <> 9
                                               THEN r1 + 1 ELSE r1 END, 0), 9) + 1
                      ELSE 1 END AS bin FROM b1),
counts AS (SELECT heading, measure, granularity, label, days, bin, count(*) AS n
           FROM b2 GROUP BY ALL),
grid AS (SELECT DISTINCT heading, measure, granularity, label, days, unnest(range(1, 11)) AS bin
         FROM counts),
histograms AS (
    SELECT g.heading, g.measure, g.granularity, CAST(g.label AS INTEGER) AS label,
           CAST(g.bin AS INTEGER) AS bin, g.days, coalesce(c.n, 0) / g.days AS probability
    FROM grid g LEFT JOIN counts c USING (heading, measure, granularity, label, days, bin)
)"""

LABEL_HISTOGRAMS_SQL = "WITH " + _HISTOGRAM_CTE + "\nSELECT * FROM histograms"

MAX_JS_DISTANCE_SQL = "WITH " + _HISTOGRAM_CTE + """,
pairs AS (
    SELECT a.heading, a.measure, a.granularity, a.label AS la, b.label AS lb,
           sqrt(greatest(sum(
               CASE WHEN a.probability > 0
                    THEN a.probability * log2(a.probability / ((a.probability + b.probability) / 2))
                    ELSE 0 END
             + CASE WHEN b.probability > 0
                    THEN b.probability * log2(b.probability / ((a.probability + b.probability) / 2))
                    ELSE 0 END) / 2, 0)) AS d
    FROM histograms a JOIN histograms b
      ON a.heading = b.heading AND a.measure = b.measure AND a.granularity = b.granularity
     AND a.bin = b.bin AND a.label < b.label
    GROUP BY ALL
),
labels AS (SELECT heading, measure, granularity, count(DISTINCT label) AS labels
           FROM histograms GROUP BY ALL)
SELECT l.heading, l.measure, l.granularity, l.labels, max(p.d) AS statistic
FROM labels l LEFT JOIN pairs p USING (heading, measure, granularity)
GROUP BY l.heading, l.measure, l.granularity, l.labels"""

SEASONAL_MEANS_SQL = "WITH " + LABELLED_CTE + """
SELECT heading, measure, ds, granularity, CAST(label AS INTEGER) AS label,
       avg(y) OVER (PARTITION BY heading, measure, granularity, label) AS pattern
FROM long_labels"""

LABEL_QUANTILES_SQL = "WITH " + LABELLED_CTE + """,
q AS (SELECT heading, measure, granularity, label, count(*) AS days,
             quantile_cont(y, [0.125, 0.25, 0.5, 0.75, 0.875]) AS q
      FROM long_labels GROUP BY ALL)
SELECT heading, measure, granularity, CAST(label AS INTEGER) AS label, days,
       q[1] AS q125, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q875
FROM q"""
