"""Daily series per product and the ordered operators on them.

A series is a long table ``(heading, measure, ds, y)``. Raw shipments are aggregated to one
row per product and day before any window runs, so every window partition holds at most
one row per calendar day of one series, however many shipments a product has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cosecha.functions import dates
from cosecha.session import bounded_join

KEY = ["heading", "measure"]
MEASURES = ("usd_kg", "net_weight")
DEFAULT_STEPS = (30, 60, 90)
# What daily series need of a shipment.
SHIPMENT_COLUMNS = ("heading", "boarding_date", "net_weight", "value_usd")


def by_series(*extra: str) -> Window:
    """Window over one series (plus ``extra`` keys) in date order."""
    return Window.partitionBy(*KEY, *extra).orderBy("ds")


def unit_price_thousandths(value: Column, weight: Column) -> Column:
    """USD per kg in whole thousandths, rounded half to even (as NumPy rounds)."""
    return F.rint(F.try_divide(value.cast("double"), weight.cast("double")) * 1000)


def unit_price(value: Column, weight: Column) -> Column:
    """USD per kg rounded to 3 decimals, halves to even."""
    return unit_price_thousandths(value, weight) / 1000


def daily_totals(sandbox: DataFrame) -> DataFrame:
    """Per heading and boarding day: shipments, total kg and summed prices (thousandths)."""
    return sandbox.groupBy("heading", F.col("boarding_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("net_weight").cast("double").alias("kg"),
        F.sum(unit_price_thousandths(F.col("value_usd"), F.col("net_weight"))).alias("milli"),
    )


def daily_series(sandbox: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Dense daily series of every heading, from its first to its last boarding day.

    ``net_weight``: the day's total kg, 0 on days without shipments. ``usd_kg``: the plain
    mean of the day's rounded shipment prices, rounded again; a day without shipments
    keeps the latest earlier value. Prices are averaged as integer thousandths so ties do
    not depend on summation order.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}; expected {MEASURES}")
    daily = daily_totals(sandbox).withColumn(
        "price", F.rint(F.col("milli") / F.col("shipments")) / 1000)
    nxt = F.lead("ds").over(Window.partitionBy("heading").orderBy("ds"))
    spans = daily.withColumn("until", F.coalesce(F.date_sub(nxt, 1), F.col("ds")))
    dense = spans.select(
        "heading", "ds", "kg", "price",
        F.explode(F.sequence("ds", "until")).alias("day"),
    )
    value = {
        "net_weight": F.when(F.col("day") == F.col("ds"), F.col("kg")).otherwise(F.lit(0.0)),
        "usd_kg": F.col("price"),
    }
    long = dense.select(
        "heading", F.col("day").alias("ds"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), value[m].alias("y"))
                            for m in measures])).alias("m"),
    )
    return long.select("heading", "m.measure", "ds", F.col("m.y").cast("double").alias("y"))


def difference(series: DataFrame, value: str = "y", out: str = "dy") -> DataFrame:
    """First difference within each series; the first day keeps its own value."""
    prev = F.lag(value, 1).over(by_series())
    return series.select(*KEY, "ds", (F.col(value) - F.coalesce(prev, F.lit(0.0))).alias(out))


def integrate(diffs: DataFrame, value: str = "dy", out: str = "y") -> DataFrame:
    """Running sum within each series: the inverse of :func:`difference`."""
    w = by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return diffs.select(*KEY, "ds", F.sum(value).over(w).alias(out))


def horizon_shift(series: DataFrame, steps: Sequence[int] = DEFAULT_STEPS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Pair each day with the value ``steps`` days later, for every horizon in ``steps``.

    All horizons are read in one window pass over each series, then exploded. A pair is
    kept only when the partner row is exactly ``steps`` days ahead, so a series of n
    days gives n - steps rows per horizon. ``extra`` columns (such as features) of day
    ``ds`` are carried along.
    """
    w = by_series()
    leads = series.select(
        *KEY, "ds", "y", *extra,
        *[F.lead("ds", int(s)).over(w).alias(f"_d{s}") for s in steps],
        *[F.lead("y", int(s)).over(w).alias(f"_y{s}") for s in steps],
    )
    pairs = F.array(*[
        F.struct(F.lit(int(s)).alias("steps"), F.col(f"_d{s}").alias("target_ds"),
                 F.col(f"_y{s}").alias("target_y"))
        for s in steps
    ])
    shifted = leads.select(*KEY, "ds", "y", *extra, F.explode(pairs).alias("p"))
    return shifted.where(F.col("p.target_ds") == F.date_add("ds", F.col("p.steps"))).select(
        *KEY, F.col("p.steps").alias("steps"), "ds", "y", *extra,
        F.col("p.target_ds").alias("target_ds"), F.col("p.target_y").alias("target_y"),
    )


def chrono_split(shifted: DataFrame, fraction: float = 0.8,
                 keys: Sequence[str] = (*KEY, "steps")) -> DataFrame:
    """Label the first ``floor(fraction * n)`` rows of each group (by date) ``train``, the
    rest ``test``."""
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    rank = F.row_number().over(w.orderBy("ds"))
    return shifted.withColumn(
        "split", F.when(rank <= F.floor(n * F.lit(fraction)), "train").otherwise("test"))


def weekly_rollup(rows: DataFrame, keys: Sequence[str] = ("heading",)) -> DataFrame:
    """Weekly shipments, total kg and plain mean USD/kg per key, weeks labelled by their
    Sunday, with every week between a key's first and last week present (empty weeks:
    0 shipments, 0 kg, null price). Price averages rows with a positive weight and a
    value; totals ignore null weights."""
    week = dates.week_sunday("boarding_date")
    price = F.when(F.col("net_weight") > 0,
                   F.try_divide(F.col("value_usd").cast("double"),
                                F.col("net_weight").cast("double")))
    weekly = rows.groupBy(*keys, week.alias("week_end")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("net_weight").cast("double").alias("net_weight"),
        F.avg(price).alias("usd_kg"),
    )
    spans = weekly.groupBy(*keys).agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = spans.select(*keys, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")))
                         .alias("week_end"))
    filled = weeks.join(weekly, [*keys, "week_end"], "left")
    return filled.select(
        *keys, "week_end",
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
        F.coalesce("net_weight", F.lit(0.0)).alias("net_weight"),
        "usd_kg",
    )


def iqr_filter(series: DataFrame, k: float = 1.5) -> DataFrame:
    """Keep the days whose value lies strictly inside the series' interquartile fences.

    Quartiles are exact, with linear interpolation between order statistics. They are
    aggregated per series (one row each) and joined back on the series key.
    """
    q = series.groupBy(*KEY).agg(F.percentile("y", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    fences = q.select(*KEY, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    spread = F.col("q3") - F.col("q1")
    return (series.join(fences, KEY)
            .where((F.col("y") > F.col("q1") - k * spread) & (F.col("y") < F.col("q3") + k * spread))
            .select(*KEY, "ds", "y"))


# Two-sided 95% normal quantile used for autocorrelation bands.
Z_975 = 1.959963984540054


def autocorrelation(series: DataFrame, lags: int = 31, z: float = Z_975,
                    value: str = "y") -> DataFrame:
    """Autocorrelation of every series up to ``lags`` with Bartlett's confidence band.

    ``acf_k = sum((y_t - m)(y_{t-k} - m)) / sum((y_t - m)^2)`` with the whole-series mean
    ``m``; null for a constant series. ``band_k = z * sqrt((1 + 2 * sum_{0<j<k} acf_j^2) / n)``
    and 0 at lag 0. All lag products come from one window pass per series.
    """
    w, whole = by_series(), Window.partitionBy(*KEY)
    centred = series.select(
        *KEY, "ds", (F.col(value) - F.avg(value).over(whole)).alias("d"),
        (F.max(value).over(whole) > F.min(value).over(whole)).alias("varies"))
    products = centred.select(
        *KEY, "varies", *[(F.col("d") * F.lag("d", k).over(w)).alias(f"p{k}") for k in range(lags + 1)])
    sums = products.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.first("varies").alias("varies"), *[F.sum(f"p{k}").alias(f"s{k}") for k in range(lags + 1)])
    long = sums.select(*KEY, "n", "s0", "varies", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s")) for k in range(lags + 1)
    ])).alias("l")).where(F.col("l.lag") < F.col("n"))
    acf = long.select(*KEY, "n", F.col("l.lag").alias("lag"),
                      F.when(F.col("varies") & (F.col("s0") != 0), F.col("l.s") / F.col("s0")).alias("acf"))
    lw = Window.partitionBy(*KEY).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") > 0, F.col("acf") * F.col("acf"))).over(lw)
    nulls_before = F.sum(F.when((F.col("lag") > 0) & F.col("acf").isNull(), 1).otherwise(0)).over(lw)
    inner = F.when(F.col("lag") == 1, F.lit(0.0)).when(nulls_before > 0, F.lit(None)).otherwise(sq)
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(z) * F.sqrt((1 + 2 * inner) / F.col("n")))
    return acf.select(*KEY, F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))


def signed_log(series: DataFrame, c: float = 0.8) -> DataFrame:
    """Signed-log compression that keeps each series' mean and spread, and its inverse.

    ``z = sign(y) ln(c|y| + 1)``; ``scaled = (z - mean_z + mean_y) * sd_y / sd_z`` (null
    when ``sd_z`` is 0); ``restored`` undoes each step and should equal ``y``.
    """
    ws = Window.partitionBy(*KEY)
    zc = F.signum("y") * F.log1p(F.lit(c) * F.abs("y"))
    staged = series.select(*KEY, "ds", "y", zc.alias("z")).select(
        "*", F.avg("y").over(ws).alias("m"), F.stddev_pop("y").over(ws).alias("s"),
        F.avg("z").over(ws).alias("mz"), F.stddev_pop("z").over(ws).alias("sz"))
    scaled = F.when(F.col("sz") != 0, (F.col("z") - F.col("mz") + F.col("m")) * F.col("s")
                    / F.col("sz"))
    z_back = F.col("scaled") / (F.col("s") / F.col("sz")) + F.col("mz") - F.col("m")
    restored = F.signum(z_back) * F.expm1(F.abs(z_back)) / F.lit(c)
    return (staged.withColumn("scaled", scaled)
            .select(*KEY, "ds", "y", "scaled",
                    F.when(F.col("scaled").isNotNull(), restored).alias("restored")))


def series_catalog(sandbox: DataFrame) -> DataFrame:
    """Per heading: the description of its earliest shipment (smallest non-null one among
    ties), first and last boarding day, days spanned and shipments."""
    first_desc = F.min(F.struct("boarding_date", F.col("description").isNull().alias("_null"),
                                "description"))
    agg = sandbox.groupBy("heading").agg(
        first_desc.alias("f"), F.min("boarding_date").alias("first_date"),
        F.max("boarding_date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "heading", F.col("f.description").alias("description"), "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("days"), "rows")


def sample_heading(sandbox: DataFrame, seed: int = 0) -> DataFrame:
    """All rows of one heading drawn with probability equal to its share of rows.

    Each heading gets a uniform draw ``u`` from a hash of ``(seed, heading)`` and key
    ``ln(u) / rows``; the largest key wins (weighted sampling by exponential keys). The
    draw depends only on the seed and the data, never on partitioning, and needs only
    the per-heading counts.
    """
    counts = sandbox.groupBy("heading").agg(F.count(F.lit(1)).alias("rows"))
    keyed = counts.select("heading", draw_key(F.lit(int(seed))).alias("key"))
    pick = keyed.agg(F.max_by("heading", F.struct("key", "heading")).alias("heading"))
    return bounded_join(sandbox, pick, "heading", "left_semi")


def draw_key(seed: Column, weight: str = "rows", item: str = "heading") -> Column:
    """Key of weighted sampling by exponential keys: ``ln(u) / weight`` with ``u`` uniform
    in (0, 1) from a hash of ``(seed, item)``; the item with the largest key is drawn with
    probability ``weight / sum(weight)``."""
    bits = F.xxhash64(seed, F.col(item)).bitwiseAND(F.lit((1 << 53) - 1))
    u = (bits.cast("double") + 0.5) / float(1 << 53)
    return F.log(u) / F.col(weight)


def top_heading(sandbox: DataFrame) -> DataFrame:
    """The heading with the most rows (ties: smallest code), as a one-row table."""
    counts = sandbox.groupBy("heading").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("heading")).limit(1).select("heading")
