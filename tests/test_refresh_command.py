"""The refresh command on files: loads, refuses, sets aside."""

from __future__ import annotations

import os

from larder.plans import refresh
from larder.schema import INVENTORY_COLUMNS
from larder.sources import snapshots

GOOD = "Milk,Dairy,Farm A,North,Active,P{0},S1,1/1/2024,1/2/2024,1/9/2024"


def _write(folder: str, *records: str) -> str:
    """A folder with one CSV file of records made up for the test."""
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join([",".join(INVENTORY_COLUMNS), *records]) + "\n")
    return folder


def test_csv_command_loads_then_refuses_then_quarantines(spark, scratch):
    target, malformed, kept = (os.path.join(scratch, t) for t in ("inventory", "malformed", "quarantine"))
    records = [GOOD.format(i) for i in range(30)]

    first = _write(os.path.join(scratch, "first"), *records, records[0], "too,short")
    assert refresh.main([first, target, "--retries", "0", "--malformed", malformed]) == 0
    assert sorted(r["product_id"] for r in snapshots.read(spark, target).collect()) == sorted(f"P{i}" for i in range(30))
    assert [r["line"] for r in snapshots.read(spark, malformed).collect()] == ["too,short"]

    too_long = GOOD.format("9" * 40)
    second = _write(os.path.join(scratch, "second"), GOOD.format("new"), too_long)
    assert refresh.main([second, target, "--retries", "0", "--malformed", malformed]) == 2
    assert snapshots.read(spark, target).count() == 30

    assert refresh.main([second, target, "--retries", "0", "--malformed", malformed, "--quarantine", kept]) == 0
    assert [r["product_id"] for r in snapshots.read(spark, target).collect()] == ["Pnew"]
    assert [r["column_name"] for r in snapshots.read(spark, kept).collect()] == ["product_id"]
