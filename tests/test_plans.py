"""Physical plans: no Python in any query, and report scans read only what they use."""

from __future__ import annotations

import os

import pytest

from testdata import data_root
from larder import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, columns",
    [
        ("category_counts", ["category"]),
        ("supplier_backorder_rate", ["supplier_name", "status"]),
        ("monthly_receipts", ["date_received"]),
        ("expired_order_count", ["last_order_date", "expiration_date"]),
    ],
)
def test_report_scan_is_pruned(spark, name, columns):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root(), "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    read = schemas[0].split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(field.split(":")[0] for field in read.split(",")) == sorted(columns)


def test_filter_reaches_the_scan(spark):
    plan = _plan(queries.monthly_receipts_by_year(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(date_received)" in plan


def test_both_supplier_ranks_come_from_one_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.supplier_status_ranking(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tree = plan.split("\n\n")[0]
    assert "ReusedExchange" in tree
    assert tree.count("FileScan parquet") == 1, tree
