"""Supplier master records and the clearance plan against direct versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from testdata import data_root
from larder import queries
from larder.operators.components import linked_groups
from larder.plans.audits import supplier_master
from larder.plans.reports import clearance_plan


def folded(value: str) -> str:
    return re.sub(r"[\s\x85]", "", value).lower()


def plain_masters(rows: list[tuple]) -> set:
    """``rows`` are id, name and status."""
    group: dict = {}

    def top(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    def nodes(i, n):
        return [(k, folded(v)) for k, v in enumerate((i, n)) if v is not None and folded(v)] or [("blank",)]

    for i, n, _ in rows:
        first, *others = nodes(i, n)
        for other in others:
            group[top(other)] = top(first)
    suppliers = defaultdict(list)
    for row in rows:
        suppliers[top(nodes(*row[:2])[0])].append(row)
    found = set()
    for same in suppliers.values():
        ids = [i for i, _, _ in same if i is not None and folded(i)]
        names = Counter(n for _, n, _ in same if n is not None and folded(n))
        name = min(names, key=lambda n: (-names[n], n), default=None)
        share = Decimal(100 * sum(s == "Backordered" for _, _, s in same)) / len(same)
        rate = float(share.quantize(Decimal("0.01"), ROUND_HALF_UP))
        found |= {(*pair, k, min(ids, default=None), name, len(same), rate) for pair, k in Counter(r[:2] for r in same).items()}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masters(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = duckdb.sql(f"select supplier_id, supplier_name, status from '{data_dir}/stock_loaded.parquet'").fetchall()
    assert {tuple(r) for r in queries.supplier_master(spark, data_dir).collect()} == plain_masters(rows)


def test_long_chains_and_blanks(spark):
    # made-up pairs: each id stands beside two names, which chain 200 of them together
    rows = [(f"S {k}", f"Name {k}", "Active") for k in range(200)] + [(f"s{k}", f"name{k + 1}", "Backordered") for k in range(199)]
    rows += [("", " ", "Active"), ("\t", "", "Backordered"), ("", "Lone", "Active"), ("X", " ", "Active")]
    table = spark.createDataFrame(rows, "supplier_id string, supplier_name string, status string")
    found = {tuple(r) for r in supplier_master(table).collect()}
    assert found == plain_masters(rows)
    assert {r[5] for r in found} == {399, 2, 1}


def test_groups_of_links(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 3), (9, 9), (7, None), (5, 6), (6, 5)], "x int, y int")
    assert sorted(map(tuple, linked_groups(links).collect())) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (9, 9)]


def test_clearance_plan(spark):
    day = dt.datetime(2025, 7, 1)
    rows = [
        # made-up stock: category, product, days until expiry, quantity, price
        ("Dairy", "Milk", 0, 10.0, "$2.50"),
        ("Dairy", "Milk", 29, None, "$2.50"),
        ("Dairy", "Milk", 30, 4.0, "free"),
        ("Dairy", "Milk", 60, 99.0, "$9"),
        ("Dairy", "Cheese", 59, 2.0, "3"),
        ("Meat", "Ham", 5, 1.0, None),
        ("Meat", "Ham", -1, 50.0, "$1"),
        ("Fish", "Cod", 12, 3.0, " $1"),
    ]
    table = spark.createDataFrame(
        [(c, p, day + dt.timedelta(days=d), q, u) for c, p, d, q, u in rows],
        "category string, product_name string, expiration_date timestamp_ntz, stock_quantity double, unit_price string",
    )
    later = lambda days: day + dt.timedelta(days=days)
    assert [tuple(r) for r in clearance_plan(table, day).collect()] == [
        ("Dairy", 1, "Milk", 2, 1, 14.0, 25.0, day),
        ("Dairy", 1, "Cheese", 0, 1, 2.0, 6.0, later(59)),
        ("Fish", 2, "Cod", 1, 0, 3.0, 0.0, later(12)),
        ("Meat", 2, "Ham", 1, 0, 1.0, 0.0, later(5)),
    ]
