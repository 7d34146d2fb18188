"""The size-checked join: broadcast by estimate, by written size, or a shuffle join."""

from __future__ import annotations

from pyspark.sql import functions as F

from cosecha.session import bounded_join, spread_groups, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_join_paths_agree(spark):
    big = spark.range(5000).selectExpr("id % 50 AS k", "id")
    small = spark.range(50).selectExpr("id AS k", "id * 10 AS v")
    by_estimate = bounded_join(big, small, "k")
    by_size = bounded_join(big, small.groupBy("k").agg(F.first("v").alias("v")), "k", byte_limit=4000)
    shuffled = bounded_join(big, small, "k", byte_limit=0)
    assert "BroadcastHashJoin" in _plan(by_estimate)
    assert "BroadcastHashJoin" in _plan(by_size)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" not in _plan(bounded_join(big, small, "k", byte_limit=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    rows = [sorted(df.collect()) for df in (by_estimate, by_size, shuffled)]
    assert rows[0] == rows[1] == rows[2]
    semi = bounded_join(big, small.where("k < 5"), "k", "left_semi")
    assert semi.columns == ["k", "id"] and semi.count() == 500


def test_stored_tables_are_reused_within_an_application(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    first = stored(spark, "probe", ("k",), build)
    second = stored(spark, "probe", ("k",), build)
    assert sorted(first.collect()) == sorted(second.collect()) and len(calls) == 1
    stored(spark, "probe", ("other",), build)
    assert len(calls) == 2


def test_costly_groups_are_spread_over_more_parts_than_cores(spark):
    spread = spread_groups(spark.range(10), ["id"])
    assert spread.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
