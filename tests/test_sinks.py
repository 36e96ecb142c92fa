"""Snapshot tables: append, full refresh, rejected loads and stopped writes."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.plans import refresh
from larder.schema import INVENTORY_SCHEMA
from larder.sources import sinks, snapshots

T0 = dt.datetime(2024, 1, 1)


def _rows(spark, names, status="Active"):
    # Made-up inventory rows for the test.
    return spark.createDataFrame(
        [(n, "Dairy", "North Farm", "Dock 1", status, f"P-{n}", "S-1", T0, T0, T0) for n in names],
        INVENTORY_SCHEMA,
    )


def _names(spark, table):
    return sorted(r["product_name"] for r in snapshots.read(spark, table).collect())


def test_append_creates_then_adds(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_append(_rows(spark, ["a", "b"]), table)
    sinks.table_append(_rows(spark, ["b"]), table)
    assert _names(spark, table) == ["a", "b", "b"]
    read_back = snapshots.read(spark, table).schema
    assert [(f.name, f.dataType) for f in read_back] == [(f.name, f.dataType) for f in INVENTORY_SCHEMA]


def test_full_refresh_replaces_and_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_append(_rows(spark, ["a", "b", "c"]), table)
    sinks.table_full_refresh(_rows(spark, ["x", "y"]), table)
    sinks.table_full_refresh(_rows(spark, ["x", "y"]), table)
    assert _names(spark, table) == ["x", "y"]


def test_rejected_refresh_keeps_earlier_rows(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_full_refresh(_rows(spark, ["a", "b"]), table)
    too_long = _rows(spark, ["c"], status="S" * 21)
    with pytest.raises(sinks.ContractViolation):
        sinks.table_full_refresh(too_long, table)
    assert _names(spark, table) == ["a", "b"]


def test_load_that_was_never_published_is_invisible(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_full_refresh(_rows(spark, ["a"]), table)
    # what a stop in the middle leaves: a new load, and appended rows not yet renamed
    snapshots.write_load(_rows(spark, ["zombie"]), table, INVENTORY_SCHEMA)
    _rows(spark, ["zombie"]).write.parquet(f"{snapshots.current_load(spark, table)}/_stopped")
    assert _names(spark, table) == ["a"]
    sinks.table_full_refresh(_rows(spark, ["b"]), table)
    assert _names(spark, table) == ["b"]


def test_appends_at_once_keep_both(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_append(_rows(spark, ["a"]), table)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda name: sinks.table_append(_rows(spark, [name]), table), "bcd"))
    assert _names(spark, table) == ["a", "b", "c", "d"]


def test_readers_keep_the_load_they_started_with(spark, scratch):
    table = os.path.join(scratch, "inv")
    sinks.table_full_refresh(_rows(spark, ["a"]), table)
    earlier = snapshots.read(spark, table)
    sinks.table_full_refresh(_rows(spark, ["b", "c"]), table)
    assert earlier.count() == 1
    assert _names(spark, table) == ["b", "c"]


def test_quarantine_needs_a_table(spark, scratch):
    with pytest.raises(ValueError):
        refresh.publish_checked(_rows(spark, ["a"]), [], os.path.join(scratch, "inv"), on_violation=refresh.QUARANTINE)
