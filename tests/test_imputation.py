"""Neighbour imputation matches a direct search, on built rows and sample tables."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import types as T

from testdata import data_root
from knn_brute import brute_knn
from larder import queries
from larder.operators.imputation import impute_knn

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)


def _fills(df, features, key="id"):
    return {r[key]: tuple(r[f] for f in features) for r in df.collect()}


def test_single_feature_is_mean_of_nearest(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 6.0), (4, None)], "id long, x double")
    got = _fills(impute_knn(df, ["x"], "id"), ["x"])
    assert got[4] == (3.0,)


def test_two_features_pick_ten_nearest(spark):
    rows = [(i, float(i), 10.0 * i) for i in range(1, 13)] + [(13, 1.0, None), (14, None, 120.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _fills(impute_knn(df, ["x", "y"], "id"), ["x", "y"])
    assert got[13] == (1.0, 55.0)
    assert got[14] == (7.5, 120.0)


def test_ties_go_to_smaller_key_and_nan_is_missing(spark):
    # Four donors at the same distance; k=2 must take the two smallest keys.
    rows = [(1, 0.0, 1.0), (2, 0.0, 2.0), (3, 0.0, 3.0), (4, 0.0, 4.0), (5, 0.0, float("nan")), (6, 5.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _fills(impute_knn(df, ["x", "y"], "id", k=2), ["x", "y"])
    assert got[5] == (0.0, 1.5)
    assert got[6] == (5.0, 1.5)
    assert got[1] == (0.0, 1.0)


def test_row_without_shared_feature_gets_mean(spark):
    rows = [(1, 1.0, 2.0), (2, 3.0, 4.0), (3, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _fills(impute_knn(df, ["x", "y"], "id"), ["x", "y"])
    assert got[3] == (2.0, 3.0)


def test_many_copies_of_one_row(spark):
    # One row repeated many times is a donor group larger than k.
    rows = [(i, 1.0, 1.0) for i in range(1, 60)] + [(60, 1.0, None), (61, 50.0, 9.0), (62, None, 8.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = _fills(impute_knn(df, ["x", "y"], "id", k=3), ["x", "y"])
    assert got[60] == (1.0, 1.0)
    # Row 61 is nearest on y, then the two copies with the smallest keys.
    assert got[62] == (pytest.approx(52.0 / 3.0), 8.0)


def test_small_decimals_are_told_apart(spark):
    rows = [(1, 0.0004, 1.0), (2, 0.0003, 2.0), (3, 0.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _fills(impute_knn(df, ["x", "y"], "id", k=1), ["y"])[3] == (2.0,)


def test_infinite_and_huge_values_are_far_away(spark):
    rows = [(1, float("inf"), 1.0), (2, 1e17, 2.0), (3, 9.0, 3.0), (4, 0.0, None), (5, float("inf"), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    nearest = _fills(impute_knn(df, ["x", "y"], "id", k=1), ["y"])
    assert nearest[4] == (3.0,)
    assert nearest[5] == (1.0,)
    assert _fills(impute_knn(df, ["x", "y"], "id", k=2), ["y"])[4] == (2.5,)


def test_means_in_an_integer_column_keep_their_fraction(spark):
    df = spark.createDataFrame([(1, 5, 1), (2, 5, 2), (3, 5, None)], "id int, x int, n int")
    got = _fills(impute_knn(df, ["x", "n"], "id"), ["n"])
    assert got == {1: (1.0,), 2: (2.0,), 3: (1.5,)}


def _random_rows(n: int, features: int, gap_share: float, seed: int) -> list[tuple]:
    """Made-up clustered values with two decimals, gaps and a few far-off rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        centre = rng.choice([0.0, 0.0, 40.0, 5000.0 if i % 50 == 0 else 10.0])
        values = [round(rng.gauss(centre, 5.0), 2) for _ in range(features)]
        rows.append((i, *[None if rng.random() < gap_share else v for v in values]))
    return rows


def test_four_features_with_gaps_match_direct_search(spark):
    names = ["a", "b", "c", "d"]
    rows = _random_rows(700, 4, 0.15, seed=3)
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, d double")
    got = _fills(impute_knn(df, names, "id", k=5), names)
    want = brute_knn([dict(zip(["id", *names], r)) for r in rows], names, "id", k=5)
    for (row, feature), fill in want.items():
        assert got[row][names.index(feature)] == pytest.approx(float(fill), rel=1e-9), (row, feature)


def _check_table(spark, folder, blocked):
    data_dir = os.path.join(data_root(), folder)
    fn = queries.impute_knn_blocked if blocked else queries.impute_knn
    got = fn(spark, data_dir)
    raw = spark.read.parquet(os.path.join(data_dir, "stock_measures.parquet"))
    features = queries._sparse_numeric_features(raw)
    assert features
    rows = [r.asDict() for r in raw.collect()]
    want = brute_knn(rows, features, "row_no", k=10, block="Catagory" if blocked else None)
    out = {r["row_no"]: r.asDict() for r in got.collect()}
    assert got.columns == raw.columns
    assert len(out) == len(rows)
    for r in rows:
        o = out[r["row_no"]]
        for c in raw.columns:
            if c in features and (r[c] is None or (isinstance(r[c], float) and math.isnan(r[c]))):
                expect = want[(r["row_no"], c)]
                if expect is None:
                    assert o[c] is None
                else:
                    assert o[c] == pytest.approx(float(expect), rel=1e-9, abs=1e-9), (r["row_no"], c)
            elif isinstance(r[c], float) and math.isnan(r[c]):
                assert math.isnan(o[c])
            else:
                assert o[c] == r[c]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_impute_knn_matches_direct_search(spark, folder):
    _check_table(spark, folder, blocked=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_impute_knn_blocked_matches_direct_search(spark, folder):
    _check_table(spark, folder, blocked=True)
