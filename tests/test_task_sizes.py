"""A task's part of the rows stays the same size, however many rows there are."""

from __future__ import annotations

import random
import re

from larder.operators import imputation, profiling, tasks
from larder.operators.cleaning import dedupe_rows
from larder.operators.imputation import impute_knn
from larder.operators.profiling import duplicate_count


def test_equal_rows_are_grouped_in_as_many_tasks_as_rows_need(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    df = spark.range(2000).selectExpr("id AS row_no", "CAST(id DIV 2 AS string) AS name")
    kept = dedupe_rows(df, ["name"], ["row_no"])
    assert kept.rdd.getNumPartitions() == 40
    assert {r["row_no"] for r in kept.collect()} == set(range(0, 2000, 2))


def test_neighbour_search_holds_one_level_of_cells_at_a_time(spark, capsys):
    pick = random.Random(5)
    rows = [(i, pick.random() if i % 9 else None, pick.random()) for i in range(3000)]
    out = impute_knn(spark.createDataFrame(rows, "row_no long, a double, b double"), ["a", "b"], "row_no")
    capsys.readouterr()
    out.explain()
    plan = capsys.readouterr().out
    assert "+- Window [" in plan and plan.count("+- Window [") <= 2


def test_repeats_are_counted_without_passing_text_on(spark, capsys):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("ab", "c", 0.0), ("a", "bc", 0.0), ("a", "bc", -0.0), (None, "a", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    found = duplicate_count(df, ["x", "y", "z"])
    assert found.first()["duplicate_rows"] == 2
    capsys.readouterr()
    found.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("x#" in line or "y#" in line for line in dealt)


def test_values_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(profiling, "MANY_VALUES", 500)
    df = spark.range(2000).selectExpr("CAST(id DIV 2 AS string) AS code", "CAST(id % 3 AS string) AS status")
    counts = profiling.value_counts(df, ["code"])
    assert counts.rdd.getNumPartitions() == 40
    assert {(r["value"], r["_n"]) for r in counts.collect()} == {(str(i), 2) for i in range(1000)}
    profile = [tuple(r) for r in profiling.profile_strings(df, ["code", "status"]).collect()]
    assert profile == [("code", 2000, 1000, "0", 2), ("status", 2000, 3, "0", 667)]


def test_rows_are_dealt_out_by_the_donors_they_make(spark, monkeypatch, capsys):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    base = spark.range(900).selectExpr("id AS _key", "0 AS _blk", "CAST(id AS double) AS _x0", "CAST(id % 7 AS double) AS _x1")
    patterns = spark.createDataFrame([(0, 0, 2), (0, 1, 1)], "_blk int, _f int, _r int")
    donors = imputation._class_donors(base, patterns, 2, 10, 0)
    capsys.readouterr()
    donors.explain()
    # 900 rows make 1,800 donors
    assert re.search(r"hashpartitioning\(_key#\w+, 36\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_rows_are_passed_on_unsorted_while_tasks_stay_small(spark):
    parts = {rows: tasks.dealt_out(spark.range(1), rows, "id").rdd.getNumPartitions() for rows in (0, 10**6, 10**8, 10**9)}
    assert parts == {0: 1, 10**6: 20, 10**8: 200, 10**9: 1000}
