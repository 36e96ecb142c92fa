"""Profiles on built columns: quartiles, ties for the commonest value, duplicates."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators import profiling


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = profiling.profile_numeric(df, ["x"]).first()
    assert (r["non_null"], r["mean"], r["p25"], r["p50"], r["p75"]) == (4, 2.5, 1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)


def test_quartiles_match_numpy_on_ties_outliers_and_nan(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 5, 20000).astype(float), rng.normal(size=5000), [1e9, -1e9]])
    rows = [(float(v),) for v in values] + [(float("nan"),), (None,)]
    df = spark.createDataFrame(rows, "x double")
    r = profiling.profile_numeric(df, ["x"]).first()
    assert r["non_null"] == len(values)
    assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(list(np.percentile(values, [25, 50, 75])))


def test_empty_column_has_null_statistics(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "k int, x double")
    r = profiling.profile_numeric(df, ["x"]).first()
    assert r["non_null"] == 0 and r["mean"] is None and r["p50"] is None


def test_string_profile_ties_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("b",), ("c",)], "s string")
    r = profiling.profile_strings(df, ["s"]).first()
    assert (r["non_null"], r["n_unique"], r["top"], r["freq"]) == (5, 3, "a", 2)


def test_duplicates_with_nulls_compare_equal(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("x", None), ("y", "1")], "a string, b string")
    assert profiling.duplicate_count(df, ["a", "b"]).first()["duplicate_rows"] == 2
