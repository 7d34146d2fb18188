"""Stretches of series: shipping seasons between quiet weeks, and levels between lasting shifts.

Windows hold one product's weeks or one series' days, however many shipments it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cosecha.operators.series import KEY
from cosecha.session import bounded_join, materialize


def shipping_seasons(weekly: DataFrame, quiet: float = 0.25, gap: int = 4) -> DataFrame:
    """Seasons of every heading and the gaps between them, from a row for each of its weeks.

    A week is quiet if it has less than the share ``quiet`` of the heading's mean ``net_weight``.
    At least ``gap`` quiet weeks in a row are a gap, and the weeks between gaps are a season, also
    where some of them are quiet. Seasons and gaps cover every week once.
    """
    whole, ordered = Window.partitionBy("heading"), Window.partitionBy("heading").orderBy("week_end")
    mean = F.avg("net_weight").over(whole)
    weeks = weekly.select("heading", "week_end", "shipments", "net_weight", (F.col("net_weight") < mean * quiet).alias("quiet"))
    # Within a run of equal weeks, both counts rise together.
    run = F.row_number().over(ordered) - F.row_number().over(Window.partitionBy("heading", "quiet").orderBy("week_end"))
    in_run = Window.partitionBy("heading", "quiet", "run")
    weeks = weeks.withColumn("run", run).withColumn("in_season", ~(F.col("quiet") & (F.count("*").over(in_run) >= gap)))
    turned = F.coalesce((F.col("in_season") != F.lag("in_season").over(ordered)).cast("int"), F.lit(0))
    weeks = weeks.withColumn("turned", turned).withColumn("part", F.sum("turned").over(ordered))
    return weeks.groupBy("heading", "part", "in_season").agg(
        F.date_sub(F.min("week_end"), 6).alias("first_day"), F.max("week_end").alias("last_day"), F.count("*").alias("weeks"),
        F.sum("shipments").alias("shipments"), F.sum("net_weight").alias("net_weight")).select(
        "heading", "first_day", "last_day", "in_season", "weeks", "shipments", "net_weight")


def level_shifts(series: DataFrame, shortest: int = 364, penalty: float = 3.0) -> DataFrame:
    """Stretches of every series between lasting shifts of its level, with their means.

    A stretch of ``m`` days is split where that lowers its sum of squares most (ties: the
    earliest day), if it does so by more than the share ``penalty * ln(m) / m`` and both parts
    have ``shortest`` days or more. All stretches of all series are split in the same round, from
    running sums, until none splits. Values count in whole thousandths, which keeps sums exact:
    adding a constant moves no boundary.
    """
    days = series.select(*KEY, "ds", F.rint(F.col("y") * 1000).cast("long").alias("v")).withColumn(
        "start", F.min("ds").over(Window.partitionBy(*KEY)))
    days = materialize(days.withColumn("open", F.lit(True)), series.sparkSession, "stretches")
    while not days.where("open").isEmpty():
        whole = Window.partitionBy(*KEY, "start")
        up_to = whole.orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = days.where("open").select(
            *KEY, "start", F.lead("ds").over(whole.orderBy("ds")).alias("split"), F.count("*").over(up_to).alias("n"), F.count("*").over(whole).alias("m"),
            F.sum("v").over(up_to).cast("decimal(38,0)").alias("left"), F.sum("v").over(whole).cast("decimal(38,0)").alias("all"),
            (F.var_pop("v").over(whole) * F.count("*").over(whole)).alias("squares"))
        # What the two means explain of the squares: (m * left - n * all)^2 / (m * n * (m - n)).
        apart = (F.col("left") * F.col("m") - F.col("all") * F.col("n")).cast("double")
        gain = apart * apart / (F.col("m").cast("double") * F.col("n") * (F.col("m") - F.col("n")))
        best = sums.where((F.col("n") >= shortest) & (F.col("m") - F.col("n") >= shortest)).withColumn("gain", gain).groupBy(*KEY, "start").agg(
            F.max_by(F.struct("split", "gain", "squares", "m"), F.struct("gain", -F.col("n"))).alias("best"))
        worth = F.col("best.gain") > F.col("best.squares") * penalty * F.ln("best.m") / F.col("best.m")
        splits = materialize(best.where(worth).select(*KEY, "start", "best.split"), series.sparkSession, "splits")
        days = bounded_join(days, splits, [*KEY, "start"], "left").select(
            *KEY, "ds", "v", F.when(F.col("ds") >= F.col("split"), F.col("split")).otherwise(F.col("start")).alias("start"),
            F.col("split").isNotNull().alias("open"))
        days = materialize(days, series.sparkSession, "stretches")
    levels = days.groupBy(*KEY, "start").agg(F.max("ds").alias("last_day"), F.count("*").alias("days"),
                                            (F.sum("v") / F.count("*") / 1000).alias("level"))
    before = F.lag("level").over(Window.partitionBy(*KEY).orderBy("start"))
    return levels.select(*KEY, F.col("start").alias("first_day"), "last_day", "days", "level", (F.col("level") - before).alias("change"))
