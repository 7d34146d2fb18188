"""Jobs that read the sandbox and the daily series built from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cosecha.functions import dates
from cosecha.operators import sandbox as sandbox_ops
from cosecha.operators import series as series_ops
from cosecha.operators import stretches
from cosecha.plans import common

# Default keyword of the ad-hoc weekly series (blueberries, upper case as customs writes it).
DEFAULT_KEYWORD = "ARÁNDANOS"
DEFAULT_KEYWORD_SINCE = dt.date(2017, 1, 1)


def daily_series(spark: SparkSession, base_dir: str, **bounds) -> DataFrame:
    """Dense daily ``usd_kg`` and ``net_weight`` series of every sandbox heading, written
    once to the shared work folder so modelling jobs start from the stored table.

    ``bounds`` override the sandbox defaults (year, usd, kg, min_count).
    """
    return common.stored_daily(spark, base_dir, **bounds)


def heading_rows(spark: SparkSession, base_dir: str, heading: str | None = None) -> DataFrame:
    """Sandbox shipments of one heading in boarding-date order.

    ``heading`` is bound as a query parameter; by default the heading with the most rows
    (ties: smallest code) is used.
    """
    box = common.analysis_sandbox(spark, base_dir)
    if heading is None:
        chosen = series_ops.top_heading(box)
        return box.join(chosen, "heading", "left_semi").orderBy("boarding_date")
    return spark.sql(
        "SELECT * FROM {box} WHERE heading = :heading ORDER BY boarding_date",
        args={"heading": heading}, box=box)


def available_headings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(heading, description)`` pairs of the sandbox."""
    return common.analysis_sandbox(spark, base_dir).select("heading", "description").distinct()


def series_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description, first and last day, span and shipments of every sandbox heading."""
    return series_ops.series_catalog(common.analysis_sandbox(spark, base_dir))


def weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly shipments, kg and mean USD/kg per sandbox heading, empty weeks filled."""
    return series_ops.weekly_rollup(common.analysis_sandbox(spark, base_dir))


def shipping_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each product's seasons began and ended, and what was shipped in and between them."""
    return stretches.shipping_seasons(weekly_rollup(spark, base_dir))


def level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a product's price or shipped weight moved to a lastingly different level."""
    return stretches.level_shifts(common.stored_daily(spark, base_dir))


def _keyword_rows(spark: SparkSession, base_dir: str, pattern: str, since: dt.date) -> DataFrame:
    fact = common.fact(spark, base_dir)
    boarding = dates.parse_yyyymmdd("boarding_date")
    return fact.where(F.col("description").rlike(pattern)).select(
        boarding.alias("boarding_date"), "net_weight", "value_usd").where(
        F.col("boarding_date") >= F.lit(since))


def keyword_series(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_KEYWORD,
                   since: dt.date = DEFAULT_KEYWORD_SINCE) -> DataFrame:
    """Weekly volume and price of fact shipments whose description matches ``pattern``
    (a case-sensitive regular expression), boarded on or after ``since``."""
    return series_ops.weekly_rollup(_keyword_rows(spark, base_dir, pattern, since), keys=())


def keyword_daily_series(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_KEYWORD,
                         since: dt.date = DEFAULT_KEYWORD_SINCE) -> DataFrame:
    """Daily volume and mean price of the shipments of ``keyword_series``. The column
    ``usd_kg_inlier`` leaves out days outside the interquartile fences of all days."""
    price = F.col("value_usd").cast("double") / F.col("net_weight").cast("double")
    days = _keyword_rows(spark, base_dir, pattern, since).groupBy(F.col("boarding_date").alias("ds")).agg(
        F.count("*").alias("shipments"), F.coalesce(F.sum("net_weight").cast("double"), F.lit(0.0)).alias("net_weight"),
        F.avg(F.when(F.col("net_weight") > 0, price)).alias("usd_kg"))
    fences = days.agg(F.percentile("usd_kg", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).select(
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("low"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("high")).first()
    inside = (F.col("usd_kg") > F.lit(fences["low"])) & (F.col("usd_kg") < F.lit(fences["high"]))
    return days.withColumn("usd_kg_inlier", F.when(inside, F.col("usd_kg")))


def shipment_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """USD per kg of every sandbox shipment, rounded as the series builder rounds."""
    box = common.analysis_sandbox(spark, base_dir)
    return box.select("heading", "boarding_date", "net_weight", "value_usd",
                      series_ops.unit_price(F.col("value_usd"), F.col("net_weight")).alias("usd_kg"))


def sample_heading(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """All sandbox rows of one heading drawn at random, weighted by its shipments."""
    return series_ops.sample_heading(common.analysis_sandbox(spark, base_dir), seed)


def iqr_filter_series(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Daily series without days outside the interquartile fences."""
    return series_ops.iqr_filter(common.stored_daily(spark, base_dir), k)


def difference_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """First difference of every daily series."""
    return series_ops.difference(common.stored_daily(spark, base_dir))


def integrate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels rebuilt from the differenced series by a running sum."""
    return series_ops.integrate(series_ops.difference(common.stored_daily(spark, base_dir)))


def autocorrelation(spark: SparkSession, base_dir: str, lags: int = 31,
                    form: str = "level") -> DataFrame:
    """Autocorrelation and confidence band of every series (``level`` or ``difference``)."""
    s = common.stored_daily(spark, base_dir)
    if form == "difference":
        d = series_ops.difference(s)
        rank = F.row_number().over(series_ops.by_series())
        s = d.withColumn("_r", rank).where(F.col("_r") > 1).select(
            *series_ops.KEY, "ds", F.col("dy").alias("y"))
    elif form != "level":
        raise ValueError("form must be 'level' or 'difference'")
    return series_ops.autocorrelation(s, lags)


def horizon_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supervised pairs of every series at 30, 60 and 90 days ahead."""
    return series_ops.horizon_shift(common.stored_daily(spark, base_dir))


def chrono_split(spark: SparkSession, base_dir: str, fraction: float = 0.8) -> DataFrame:
    """Shifted pairs split chronologically into train and test."""
    return series_ops.chrono_split(series_ops.horizon_shift(common.stored_daily(spark, base_dir)),
                                   fraction)


def signed_log_transform(spark: SparkSession, base_dir: str, c: float = 0.8) -> DataFrame:
    """Signed-log compression of every series and its inverse."""
    return series_ops.signed_log(common.stored_daily(spark, base_dir), c)


# --- expected-result SQL ------------------------------------------------------------------------

_SANDBOX = "WITH " + common.SANDBOX_CTE
_SERIES = "WITH " + common.SERIES_CTE

DAILY_SERIES_SQL = _SERIES + "\nSELECT * FROM series"

HEADING_ROWS_SQL = _SANDBOX + """,
top AS (SELECT heading FROM sandbox GROUP BY heading ORDER BY count(*) DESC, heading LIMIT 1)
SELECT * FROM sandbox WHERE heading IN (SELECT heading FROM top)"""

AVAILABLE_HEADINGS_SQL = _SANDBOX + "\nSELECT DISTINCT heading, description FROM sandbox"

SERIES_CATALOG_SQL = _SANDBOX + """
SELECT heading,
       arg_min(description, (boarding_date, description IS NULL, description)) AS description,
       min(boarding_date) AS first_date, max(boarding_date) AS last_date,
       CAST(max(boarding_date) - min(boarding_date) + 1 AS INTEGER) AS days, count(*) AS rows
FROM sandbox GROUP BY heading"""

WEEKLY_ROLLUP_SQL = _SANDBOX + """,
w AS (
    SELECT heading, CAST(boarding_date + (6 - (isodow(boarding_date) - 1)) * INTERVAL 1 DAY AS DATE)
               AS week_end,
           count(*) AS shipments, CAST(sum(net_weight) AS DOUBLE) AS net_weight,
           avg(CAST(value_usd AS DOUBLE) / CAST(net_weight AS DOUBLE)) AS usd_kg
    FROM sandbox GROUP BY ALL
),
spans AS (SELECT heading, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY heading),
weeks AS (SELECT heading, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end
          FROM spans)
SELECT k.heading, k.week_end, coalesce(w.shipments, 0) AS shipments,
       coalesce(w.net_weight, 0) AS net_weight, w.usd_kg
FROM weeks k LEFT JOIN w ON k.heading = w.heading AND k.week_end = w.week_end"""

SHIPPING_SEASONS_SQL = "WITH weekly AS (" + WEEKLY_ROLLUP_SQL + """),
marked AS (
    SELECT *, net_weight < avg(net_weight) OVER (PARTITION BY heading) / 4 AS quiet,
           row_number() OVER (PARTITION BY heading ORDER BY week_end) AS place FROM weekly
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY heading, quiet ORDER BY week_end) AS run FROM marked),
gaps AS (SELECT *, NOT (quiet AND count(*) OVER (PARTITION BY heading, quiet, run) >= 4) AS in_season FROM runs),
parts AS (SELECT *, place - row_number() OVER (PARTITION BY heading, in_season ORDER BY week_end) AS part FROM gaps)
SELECT heading, CAST(min(week_end) - INTERVAL 6 DAY AS DATE) AS first_day, max(week_end) AS last_day, in_season,
       count(*) AS weeks, CAST(sum(shipments) AS BIGINT) AS shipments, sum(net_weight) AS net_weight
FROM parts GROUP BY heading, in_season, part"""

KEYWORD_SERIES_SQL = "WITH " + common.FACT_CTE + """,
kept AS (
    SELECT """ + common.DATE8_SQL.format(c="boarding_date") + """ AS d, net_weight, value_usd
    FROM fact WHERE regexp_matches(description, 'ARÁNDANOS')
),
k2 AS (SELECT * FROM kept WHERE d >= DATE '2017-01-01'),
w AS (
    SELECT CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS week_end, count(*) AS shipments,
           coalesce(CAST(sum(net_weight) AS DOUBLE), 0) AS net_weight,
           avg(CASE WHEN net_weight > 0 THEN CAST(value_usd AS DOUBLE) / CAST(net_weight AS DOUBLE) END)
               AS usd_kg
    FROM k2 GROUP BY 1
),
weeks AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE)
              AS week_end FROM w)
SELECT k.week_end, coalesce(w.shipments, 0) AS shipments, coalesce(w.net_weight, 0) AS net_weight,
       w.usd_kg
FROM weeks k LEFT JOIN w ON k.week_end = w.week_end"""

KEYWORD_DAILY_SERIES_SQL = KEYWORD_SERIES_SQL.split("w AS (")[0] + """days AS (
    SELECT d AS ds, count(*) AS shipments, coalesce(CAST(sum(net_weight) AS DOUBLE), 0) AS net_weight,
           avg(CASE WHEN net_weight > 0 THEN CAST(value_usd AS DOUBLE) / CAST(net_weight AS DOUBLE) END) AS usd_kg
    FROM k2 GROUP BY 1
),
q AS (SELECT quantile_cont(usd_kg, 0.25) AS q1, quantile_cont(usd_kg, 0.75) AS q3 FROM days)
SELECT days.*, CASE WHEN usd_kg > q1 - 1.5 * (q3 - q1) AND usd_kg < q3 + 1.5 * (q3 - q1) THEN usd_kg END AS usd_kg_inlier
FROM days, q"""

SHIPMENT_UNIT_PRICE_SQL = _SANDBOX + """
SELECT heading, boarding_date, net_weight, value_usd,
       round_even(CAST(value_usd AS DOUBLE) / CAST(net_weight AS DOUBLE) * 1000, 0) / 1000 AS usd_kg
FROM sandbox"""

IQR_FILTER_SERIES_SQL = _SERIES + """,
q AS (SELECT heading, measure, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
      FROM series GROUP BY ALL)
SELECT s.heading, s.measure, s.ds, s.y FROM series s JOIN q USING (heading, measure)
WHERE s.y > q1 - 1.5 * (q3 - q1) AND s.y < q3 + 1.5 * (q3 - q1)"""

DIFFERENCE_SERIES_SQL = _SERIES + """
SELECT heading, measure, ds,
       y - coalesce(lag(y) OVER (PARTITION BY heading, measure ORDER BY ds), 0) AS dy
FROM series"""

INTEGRATE_SERIES_SQL = _SERIES + """
SELECT heading, measure, ds, y FROM series"""

_SHIFTED_CTE = common.SERIES_CTE + """,
with_steps AS (SELECT *, unnest([30, 60, 90]) AS steps FROM series),
shifted AS (
    SELECT a.heading, a.measure, CAST(a.steps AS INTEGER) AS steps, a.ds, a.y,
           b.ds AS target_ds, b.y AS target_y
    FROM with_steps a
    JOIN series b ON b.heading = a.heading AND b.measure = a.measure
                 AND b.ds = CAST(a.ds + a.steps * INTERVAL 1 DAY AS DATE)
)"""

HORIZON_SHIFT_SQL = "WITH " + _SHIFTED_CTE + "\nSELECT * FROM shifted"

CHRONO_SPLIT_SQL = "WITH " + _SHIFTED_CTE + """
SELECT *, CASE WHEN row_number() OVER (PARTITION BY heading, measure, steps ORDER BY ds)
                    <= floor(0.8 * count(*) OVER (PARTITION BY heading, measure, steps))
               THEN 'train' ELSE 'test' END AS split
FROM shifted"""

SIGNED_LOG_TRANSFORM_SQL = _SERIES + """,
z AS (SELECT *, sign(y) * ln(0.8 * abs(y) + 1) AS z FROM series),
st AS (SELECT *, avg(y) OVER k AS m, stddev_pop(y) OVER k AS s, avg(z) OVER k AS mz,
              stddev_pop(z) OVER k AS sz FROM z WINDOW k AS (PARTITION BY heading, measure)),
sc AS (SELECT *, CASE WHEN sz <> 0 THEN (z - mz + m) * s / sz END AS scaled FROM st)
SELECT heading, measure, ds, y, scaled,
       sign(scaled / (s / sz) + mz - m) * (exp(abs(scaled / (s / sz) + mz - m)) - 1) / 0.8 AS restored
FROM sc"""


_ACF_PRODUCTS = ",\n".join(
    f"       d * lag(d, {k}) OVER (PARTITION BY heading, measure ORDER BY ds) AS p{k}"
    for k in range(32))
_ACF_SUMS = ",\n".join(f"       sum(p{k}) AS s{k}" for k in range(32))
_ACF_UNNEST = ", ".join(f"s{k}" for k in range(32))

AUTOCORRELATION_SQL = _SERIES + """,
centred AS (SELECT heading, measure, ds, y - avg(y) OVER (PARTITION BY heading, measure) AS d
            FROM series),
products AS (SELECT heading, measure,
""" + _ACF_PRODUCTS + """
             FROM centred),
sums AS (SELECT heading, measure, count(*) AS n,
""" + _ACF_SUMS + """
         FROM products GROUP BY heading, measure),
long AS (SELECT heading, measure, n, s0, unnest(range(32)) AS lag, unnest([""" + _ACF_UNNEST + """]) AS s
         FROM sums),
acf AS (SELECT heading, measure, n, CAST(lag AS INTEGER) AS lag,
               CASE WHEN s0 <> 0 THEN s / s0 END AS acf
        FROM long WHERE lag < n),
cum AS (SELECT *, sum(CASE WHEN lag > 0 THEN acf * acf END) OVER w AS sq,
               sum(CASE WHEN lag > 0 AND acf IS NULL THEN 1 ELSE 0 END) OVER w AS nulls
        FROM acf WINDOW w AS (PARTITION BY heading, measure ORDER BY lag
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT heading, measure, lag, acf,
       CASE WHEN lag = 0 THEN 0.0
            WHEN lag = 1 THEN 1.959963984540054 * sqrt(1.0 / n)
            WHEN nulls > 0 THEN NULL
            ELSE 1.959963984540054 * sqrt((1 + 2 * sq) / n) END AS band
FROM cum"""
