"""Updates that stop, past states of the fact table, exporter sketches, and old batch formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cosecha.operators import formatting, history, raw, sandbox, series, updates
from cosecha.plans import common
from cosecha.sources import sql, tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


class Stopped(Exception):
    pass


def test_a_stopped_update_is_made_good(spark, sf0001, tmp_dir):
    table, dimension = tables.export_records(spark, sf0001), common.dimension(spark, sf0001)
    earlier, bounds = table.where("batch_week NOT LIKE '%23'"), {"min_count": 60}
    update = lambda rows, **how: updates.update_exports(rows, dimension, tmp_dir, **how, **bounds)
    assert updates.read_snapshot(spark, tmp_dir).version == 0
    update(earlier)
    known = updates.read_snapshot(spark, tmp_dir)
    for writes in (0, 1, 0, 1):  # from the third stop on, the shipments are written already
        left = [writes]

        def write(step):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return step()

        with pytest.raises(Stopped):
            update(table, write=write)
        seen = updates.read_snapshot(spark, tmp_dir)
        assert seen.version == 1 and same(seen.facts, known.facts) and same(seen.series, known.series)
    before, after = update(table)
    facts = formatting.format_exports(raw.current_rows(table))
    assert same(after.facts, facts) and same(after.series, series.daily_series(sandbox.build_sandbox(facts, dimension, **bounds)))
    assert (before.version, after.version) == (1, 2) and update(table)[1].version == 2


def test_a_batch_loaded_again_replaces_its_rows(spark, sf0001, tmp_dir):
    table, dimension = tables.export_records(spark, sf0001).where("batch_week LIKE '%19'"), common.dimension(spark, sf0001)
    batch = table.agg(F.max("batch_week")).first()[0]
    again = table.where(F.col("batch_week") == batch).limit(3).withColumn("load_date", F.lit("20991231"))
    updates.update_exports(table, dimension, tmp_dir, min_count=5)
    after = updates.update_exports(table.unionByName(again), dimension, tmp_dir, min_count=5)[1]
    assert same(after.facts, formatting.format_exports(raw.current_rows(table.unionByName(again))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_as_known_on_any_day(spark, data_root, folder, tmp_dir):
    table = tables.export_records(spark, f"{data_root}/{folder}")
    days = sorted(r[0] for r in table.select("load_date").distinct().collect())
    late = table.where(F.col("load_date") > days[len(days) // 2])
    assert history.append_history(late, tmp_dir) > 0 and history.append_history(table, tmp_dir) > 0  # in the wrong order
    assert history.append_history(table, tmp_dir) == 0
    everything = history.read_history(spark, tmp_dir)
    for day in ["20100101", "20991231", days[0], days[len(days) // 2], days[-2]]:
        want = formatting.format_exports(raw.current_rows(table.where(F.col("load_date") <= day)))
        assert same(history.facts_on(spark, tmp_dir, day), want)
        valid = everything.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))
        assert same(valid.drop("known_from", "known_until"), want)


def test_batches_of_different_columns_are_stacked(spark, tmp_dir):
    # Made-up batches: another order, text for a number, a column missing, another case.
    spark.createDataFrame([(1, "a", 1.5)], "CODE long, Name string, kg double").write.parquet(f"{tmp_dir}/1")
    spark.createDataFrame([("b ", "2"), (None, None)], "name string, code string").write.parquet(f"{tmp_dir}/2")
    schema = spark.createDataFrame([], "code long, name string, kg double").schema
    got = raw.stack_batches(spark, [f"{tmp_dir}/1", f"{tmp_dir}/2"], schema)
    assert got.schema == schema and sorted(map(tuple, got.collect()), key=str) == [(1, "a", 1.5), (2, "b ", None), (None, None, None)]
    assert raw.stack_batches(spark, [], schema).count() == 0


def test_sql_files_run_with_bound_values(spark, tmp_dir):
    for name, text in {"b.sql": "SELECT word, count(*) FROM words WHERE word <> :word GROUP BY word", "a.sql": "SELECT 1", "c.sql": "SELECT word, raise_error('no') FROM words",
                       "note.txt": "not SQL"}.items():
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(text)
    words = spark.createDataFrame([("x",), ("x",), ("'; DROP TABLE words; --",)], "word string")
    got = [tuple(r) for r in sql.run_sql_files(spark, tmp_dir, {"word": "'; DROP TABLE words; --"}, words=words).orderBy("file").collect()]
    assert [r[:3] for r in got] == [("a.sql", None, None), ("b.sql", "x", 2), ("c.sql", None, None)]
    assert got[0][3] and got[1][3] is None and "no" in got[2][3]
    assert not spark.catalog.tableExists("words")


def test_empty_tables_have_their_rows(spark, sf0001):
    from cosecha.operators import profiling
    empty = common.corrected(spark, sf0001).limit(0)
    assert sorted(map(tuple, profiling.frequency_retention(empty).collect())) == [(10, None, 0, 0), (100, None, 0, 0), (1000, None, 0, 0), (10000, None, 0, 0)]
    assert [tuple(r) for r in profiling.table_profile(tables.export_records(spark, sf0001).limit(0)).collect()] == [("all", 0, 18)]
