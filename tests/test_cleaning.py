"""Cleaning steps on small made-up tables with hand-worked answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.operators import cleaning
from larder.operators.profiling import duplicate_count


def test_policy_threshold_is_strict(spark):
    def col(nulls):
        return [None] * nulls + ["v"] * (100 - nulls)

    rows = list(zip(range(100), col(0), col(4), col(5), col(6)))
    df = spark.createDataFrame(rows, "k int, a string, b string, c string, d string")
    got = {r["column_name"]: r["action"] for r in cleaning.null_policy(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": "keep", "b": "drop", "c": "keep", "d": "impute"}
    inclusive = cleaning.null_policy(df, ["c"], inclusive=True).first()
    assert inclusive["action"] == "drop"


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)], "k int, s string")
    got = {r["k"]: r["s"] for r in cleaning.impute_mode(df, ["s"]).collect()}
    assert got[5] == "a"


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, s string")
    assert [r["s"] for r in cleaning.impute_mode(df, ["s"]).collect()] == [None, None]


def test_dedupe_keeps_first_and_nulls_match(spark):
    df = spark.createDataFrame([(3, "x", None), (1, "x", None), (2, "x", None), (4, "y", "1")], "k int, a string, b string")
    got = sorted(r["k"] for r in cleaning.dedupe_rows(df, ["a", "b"], ["k"]).collect())
    assert got == [1, 4]


def test_dates_parse_or_become_null(spark):
    texts = ["8/16/2024", "2/30/2024", "x", "01/05/2024", "2024-03-10 02:30:00", "31/12/2024", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, d string")
    got = {r["k"]: r["d"] for r in cleaning.parse_dates(df, ["d"]).collect()}
    assert got[0] == dt.datetime(2024, 8, 16)
    assert got[1] is None and got[2] is None and got[5] is None and got[6] is None
    assert got[3] == dt.datetime(2024, 1, 5)
    assert got[4] == dt.datetime(2024, 3, 10, 2, 30)


def test_two_spellings_of_one_date_survive_cleaning(spark):
    rows = [(1, "a", "1/5/2024"), (2, "a", "01/05/2024"), (3, "a", "1/5/2024")]
    df = spark.createDataFrame(rows, "row_no long, Product_Name string, Date_Received string")
    out = cleaning.clean(df, ["Product_Name", "Date_Received"], ["row_no"], ["Date_Received"])
    got = sorted((r["row_no"], r["date_received"]) for r in out.collect())
    assert got == [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 1, 5))]
    assert out.columns == ["row_no", "product_name", "date_received"]


def test_header_spellings_normalise(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "Row_No int, Catagory string, Status_ string, warehouse_locations string")
    assert cleaning.normalize_columns(df).columns == ["row_no", "category", "status", "warehouse_location"]
    clash = df.withColumn("Category", F.lit("q"))
    try:
        cleaning.normalize_columns(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("two columns mapping to one name must fail")


def test_select_by_type(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "k long, s string, x double")
    assert cleaning.select_by_type(df, df.columns, "numeric").columns == ["k", "x"]
    assert cleaning.select_by_type(df, df.columns, "text").columns == ["s"]


def test_equal_rows_are_dealt_out_before_they_are_grouped(spark):
    rows = spark.range(3000).select(F.col("id").alias("row_no"), F.when(F.col("id") % 3 == 0, F.lit("x")).otherwise(F.col("id").cast("string")).alias("a"))
    distinct = rows.where("a <> 'x'")
    plan = cleaning.dedupe_rows(distinct, ["a"], ["row_no"])._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate(")  # the plan's lowest steps come last
    # a value with a third of the rows counts as any other
    assert cleaning.dedupe_rows(rows, ["a"], ["row_no"]).where("a = 'x'").collect()[0]["row_no"] == 0
    assert cleaning.dedupe_rows(rows, ["a"], ["row_no"]).count() == 2001
    assert duplicate_count(rows, ["a"]).first()[0] == 999
