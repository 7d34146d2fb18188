"""Shipments whose description fits another product code better than their own.

A naive Bayes model of words per heading. It is learned by one aggregation per word and heading.
The table of weights that comes out grows with the vocabulary and not with shipments, so as long
as it is small each task holds it and scores its shipments without a shuffle. Beyond that size
the same scores come from joins, which make a row for each word of a text and heading that had it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cosecha.session import bounded_join, materialize, ship_package

SMOOTHING = 0.1  # shipments that every heading is taken to have had with every word
CELLS = 8_000_000  # words times headings that a task may hold, at 8 bytes each


def word_set(text: str):
    """The different words of a text in lower case, in order; those with digits are left out."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{Nd}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike(r"\p{Nd}"))))


def score_headings(rows: DataFrame, cells: int = CELLS) -> DataFrame:
    """``rows`` (``heading``, ``description``) with ``score`` and ``suggested_heading``.

    ``score`` is how unlikely the heading is given the words: minus the logarithm of its
    probability, so more means worse. An empty description only tells how rare the heading is, and
    has no suggestion. Rows without a heading are scored as if under one that never occurred.
    """
    spark = rows.sparkSession
    named = rows.where("heading IS NOT NULL")
    totals = materialize(named.groupBy("heading").agg(F.count("*").alias("total")), spark, "heading-totals")
    total = totals.agg(F.sum("total")).first()[0] or 1
    priors = totals.select("heading", F.ln(F.col("total") / total).alias("prior"),
                           F.ln(SMOOTHING / (F.col("total") + 2 * SMOOTHING)).alias("unseen"))
    usual = (priors.orderBy(F.desc("prior"), "heading").first() or [None])[0]  # fits best where no word tells
    held = named.select("heading", F.explode(word_set("description")).alias("word")).groupBy("heading", "word").count()
    # A word the heading has had weighs this much more than one it hasn't.
    weights = materialize(held.select("word", F.col("heading").alias("other"), F.ln(F.col("count") / SMOOTHING + 1).alias("weight")), spark, "word-weights")
    never = float(np.log(SMOOTHING / (total + SMOOTHING)))
    small = weights.select("word").distinct().count() * totals.count() <= cells
    scored = (_by_table if small else _by_joins)(rows.withColumn("words", word_set("description")), priors, weights, never)
    return scored.select(*rows.columns, "score", F.when(F.col("description") != "", F.coalesce("suggested", F.lit(usual))).alias("suggested_heading"))


def _by_table(rows: DataFrame, priors: DataFrame, weights: DataFrame, never: float) -> DataFrame:
    """``rows`` with ``score`` and ``suggested``, from a table of weights that every task holds."""
    spark = rows.sparkSession
    ship_package(spark)
    known, pairs = priors.orderBy("heading").toPandas(), weights.toPandas()
    column = {h: i for i, h in enumerate(known["heading"])}
    line = {w: i for i, w in enumerate(pairs["word"].unique(), 1)}  # 0 stands for unknown words
    table = np.zeros((len(line) + 1, len(column)))
    table[pairs["word"].map(line).to_numpy(int), pairs["other"].map(column).to_numpy(int)] = pairs["weight"]
    shared = spark.sparkContext.broadcast((column, line, table, known["prior"].to_numpy(float), known["unseen"].to_numpy(float)))

    @F.pandas_udf("score double, suggested string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        column, line, table, prior, unseen = shared.value
        names = list(column)
        for headings, texts in batches:
            out = []
            for heading, words in zip(headings, texts):
                own = column.get(heading)
                score, suggested = -(never if own is None else prior[own]), None
                weight = table[[line.get(w, 0) for w in words]].sum(0)
                if weight.any():
                    fit = np.where(weight > 0, weight + prior + len(words) * unseen, -np.inf)
                    best = int(fit.argmax())
                    suggested = names[best]
                    if own is not None and weight[own] > 0:
                        score = fit[best] + np.log(np.exp(fit - fit[best]).sum()) - fit[own]
                out.append((score, suggested))
            yield pd.DataFrame(out, columns=["score", "suggested"])

    return rows.withColumn("judged", judge("heading", "words")).select("*", "judged.*")


def _by_joins(rows: DataFrame, priors: DataFrame, weights: DataFrame, never: float) -> DataFrame:
    """The same for a vocabulary of any size: each set of words is scored once, by joins."""
    spark = rows.sparkSession
    counted = materialize(rows.select("heading", "words").distinct(), spark, "word-sets")
    each = counted.select("words").distinct().select("words", F.explode("words").alias("word"))
    shared = bounded_join(each, weights, "word").groupBy("words", "other").agg(F.sum("weight").alias("weight"))
    fits = materialize(bounded_join(shared, priors.withColumnRenamed("heading", "other"), "other").select(
        "words", "other", (F.col("weight") + F.col("prior") + F.size("words") * F.col("unseen")).alias("fit")), spark, "fits")
    best = fits.groupBy("words").agg(F.max("fit").alias("most"), F.min_by("other", F.struct(-F.col("fit"), "other")).alias("suggested"))
    summed = bounded_join(fits, best, "words").groupBy("words", "suggested").agg(
        (F.max("most") + F.ln(F.sum(F.exp(F.col("fit") - F.col("most"))))).alias("all"))
    own = bounded_join(counted, priors, "heading", "left")
    own = own.join(fits.withColumnRenamed("other", "heading"), ["heading", "words"], "left").join(summed, "words", "left")
    score = F.coalesce(F.col("all") - F.col("fit"), -F.coalesce("prior", F.lit(never)))
    scores = own.select(F.col("heading").alias("of"), F.col("words").alias("set"), score.alias("score"), "suggested")
    return bounded_join(rows, scores, (F.col("words") == F.col("set")) & F.col("heading").eqNullSafe(F.col("of")))
