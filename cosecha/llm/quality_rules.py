"""Quality rules whose thresholds follow each language and source.

Word and line statistics of every text are compared with fences from mergeable quantile
sketches of its own language and source: what is normal in one source (symbols in code,
repeated lines in lyrics) isn't held against it by a cutoff made for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cosecha.session import bounded_join, materialize, ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
# Measures that are fenced, each with the share of a group's texts taken to be normal in it. Sound
# texts differ most in how much they repeat (refrains, lists, tables), so there it is larger.
NORMAL = {"symbols_per_word": 0.9, "chars_per_word": 0.9, "dup_lines_per_word": 0.99, "repeat_share": 0.99}


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one whole text; all are 0 for null.

    Words are parted by ASCII white space. Duplicate lines hold a word and equal an earlier
    line; repeated words lie in a run of three words that the text has at least twice.
    """
    words = (text or b"").split()
    if not words:
        return 0, 0, sum(map((text or b"").count, SYMBOLS)), 0, 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 3:
        _, pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
        _, runs, times = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
        twice = times[runs] > 1
        for shift in range(3):
            repeated[shift:shift + len(twice)] |= twice
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()))


def _measures() -> dict[str, Column]:
    """Each measure, and as ``least_`` the least that a text's small counts make likely."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    counts = {"symbols_per_word": "n_symbols", "dup_lines_per_word": "n_dup_lines", "repeat_share": "n_repeat_words"}
    least = {f"least_{name}": F.greatest(F.col(c) - 3 * F.sqrt(c), F.lit(0)) / words for name, c in counts.items()}
    length = F.col("word_chars") / words
    return {name: F.col(c) / words for name, c in counts.items()} | least | {"chars_per_word": length, "least_chars_per_word": length}


def _fences(width: float) -> list[Column]:
    """Per measure, the upper end of what is normal in the rows that are aggregated: ``width``
    times as far above the upper quantile as that lies above the median."""
    out = []
    for name, share in NORMAL.items():
        quantiles = F.percentile_approx(name, [0.5, share], 1000)
        out.append((quantiles[1] + width * (quantiles[1] - quantiles[0])).alias(f"{name}_most"))
    return out


def apply_quality_rules(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5,
                        width: float = 3.0, own_docs: int = 100) -> DataFrame:
    """Counts and verdict for every document: ``doc_id``, ``lang``, ``source``, the counts,
    ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words or with more than
    ``most_repeated`` of them repeated; null texts are among them. Others are kept if no
    measure clearly lies above its fence. Quantiles come from the documents that pass the base rules
    in the same language and source (null is a value like others). A group's own fence counts
    by its number of such documents, against ``own_docs`` for the wider of the fences of its
    source and its language, so a small group has no other rules than a large one.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)

    counted = docs.select("doc_id", "lang", "source", counts(F.col("text").cast("binary")).alias("c"))
    counted = counted.select("doc_id", "lang", "source", "c.*").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    counted = materialize(counted, spark, "text-counts").withColumns(_measures())
    sound = counted.where(~F.col("base_failed"))
    groups = sound.groupBy("lang", "source").agg(F.count("*").alias("docs"), *_fences(width)).alias("g")
    sources, langs = (sound.groupBy(c).agg(*_fences(width)).alias(c) for c in ("source", "lang"))
    groups = (groups.join(sources, F.col("g.source").eqNullSafe(F.col("source.source")))
              .join(langs, F.col("g.lang").eqNullSafe(F.col("lang.lang"))))
    blended = [((F.col("docs") * F.col(f"g.{name}_most") + own_docs * F.greatest(f"source.{name}_most", f"lang.{name}_most"))
                / (F.col("docs") + own_docs)).alias(f"{name}_most") for name in NORMAL]
    groups = groups.select(F.col("g.lang").alias("group_lang"), F.col("g.source").alias("group_source"), *blended)
    joined = bounded_join(counted, groups, F.col("lang").eqNullSafe(F.col("group_lang"))
                          & F.col("source").eqNullSafe(F.col("group_source")), "left")
    normal = F.lit(True)
    for name in NORMAL:
        normal = normal & (F.col(f"least_{name}") <= F.coalesce(f"{name}_most", F.lit(0.0)))
    return joined.select("doc_id", "lang", "source", *COUNTS, "base_failed",
                         (~F.col("base_failed") & normal).alias("kept"))
