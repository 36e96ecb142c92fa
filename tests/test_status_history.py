"""Status periods and daily counts on made-up sightings, in every order of arrival."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from larder.plans.status_history import STATUS_SCHEMA, daily_status_trend, sightings, start_history_stream, status_periods
from larder.sources import snapshots


def made_up(rows: int) -> list[tuple]:
    """Rows over five months; one item has half of them, and some times and statuses are shared."""
    draw = np.random.default_rng(2)
    found = []
    for k in range(rows):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=int(draw.integers(0, 150 * 4)) * 6)
        item = "busy" if draw.random() < 0.5 else f"P{draw.integers(0, 6)}"
        status = [None, "Active", "active", "Backordered"][int(draw.choice(4, p=[0.05, 0.6, 0.05, 0.3]))]
        found.append((k, f"f{k % 9}", at, item if draw.random() > 0.02 else None, status))
    return found


def plain_periods(rows: list[tuple]) -> list[tuple]:
    last = {}
    for n, _, at, item, status in sorted(rows, key=lambda r: r[0]):
        if item is not None and status is not None:
            last[item, at] = status
    periods = []
    for item, at in sorted(last):
        if periods and periods[-1][0] == item:
            if periods[-1][1] == last[item, at]:
                periods[-1][4] += 1
                continue
            periods[-1][3] = at
        periods.append([item, last[item, at], at, None, 1])
    return [tuple(p) for p in periods]


def test_periods_cross_months(spark):
    rows = made_up(900)
    found = status_periods(sightings(spark.createDataFrame(rows, STATUS_SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == plain_periods(rows)


def test_late_files_correct_earlier_periods(spark, scratch):
    rows = made_up(120)
    landing, received, target, checkpoint = (os.path.join(scratch, n) for n in ("landing", "received", "target", "checkpoint"))
    for files in (("f7", "f2", "f5"), ("f0", "f1"), ("f8", "f3", "f4", "f6")):
        lot = spark.createDataFrame([r for r in rows if r[1] in files], STATUS_SCHEMA)
        lot.coalesce(1).write.mode("append").parquet(landing)
        start_history_stream(spark, landing, received, target, checkpoint).awaitTermination()
    # a second stream that starts from nothing meets all files again
    start_history_stream(spark, landing, received, target, checkpoint + "-new").awaitTermination()
    found = snapshots.read(spark, target).collect()
    assert sorted(map(tuple, found), key=lambda r: (r[0], r[2])) == plain_periods(rows)


def test_daily_counts_of_nothing(spark):
    assert daily_status_trend(spark.createDataFrame([], STATUS_SCHEMA)).count() == 0
