"""Reports on small made-up inventories whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

from larder.plans import reports
from larder.schema import INVENTORY_SCHEMA

D0 = dt.datetime(2024, 1, 1)


def _inv(spark, rows):
    """Made-up inventory rows: (product, category, supplier, warehouse, status, received, last order, expiry)."""
    data = [
        (p, c, s, w, st, f"P-{i}", f"S-{s}", rec, last, exp)
        for i, (p, c, s, w, st, rec, last, exp) in enumerate(rows)
    ]
    return spark.createDataFrame(data, INVENTORY_SCHEMA)


def _row(supplier="a", status="Active", category="Dairy", warehouse="W1", product="milk", rec=D0, last=D0, exp=D0):
    return (product, category, supplier, warehouse, status, rec, last, exp)


def test_backorder_rate_rounds_half_up_exactly(spark):
    inv = _inv(spark, [_row(status="Backordered")] * 23 + [_row()] * 137)
    r = reports.supplier_backorder_rate(inv).first()
    assert (r["total_supply"], r["total_backordered"], r["backorder_pct"]) == (160, 23, 14.38)


def test_risk_tiers_leave_gaps_at_one_sixth_and_one_half(spark):
    rows = [_row("s0")]
    rows += [_row("s16", "Backordered")] + [_row("s16")] * 5
    rows += [_row("s33", "Backordered")] + [_row("s33")] * 2
    rows += [_row("s50", "Backordered"), _row("s50")]
    rows += [_row("s100", "Backordered")]
    r = reports.supplier_risk_summary(_inv(spark, rows)).first().asDict()
    assert r == {
        "high_risk": 1, "high_risk_pct": 20.0, "medium_risk": 1, "medium_risk_pct": 20.0,
        "low_risk": 1, "low_risk_pct": 20.0, "total": 5,
    }
    closed = reports.supplier_risk_closed_tiers(_inv(spark, rows)).first()
    assert closed["medium_risk"] == 3


def test_empty_table_gives_zero_counts_and_null_shares(spark):
    r = reports.supplier_risk_summary(_inv(spark, [])).first()
    assert r["total"] == 0 and r["high_risk_pct"] is None
    w = reports.warehouse_health_summary(_inv(spark, [])).first()
    assert w["total"] == 0 and w["with_discontinued_pct"] is None


def test_shelf_life_labels_use_exact_spans(spark):
    days = dt.timedelta(days=1)
    spans = [0 * days, 29 * days, 30 * days, 59 * days, -days, -dt.timedelta(hours=1), 60 * days]
    inv = _inv(spark, [_row(product=str(i), exp=D0 + s) for i, s in enumerate(spans)])
    got = {r["product_name"]: (r["shelf_life_days"], r["expiry_label"]) for r in reports.shelf_life_buckets(inv).collect()}
    assert [got[str(i)][1] for i in range(7)] == [
        "30 days", "30 days", "30 - 60 days", "30 - 60 days", "> 60 days", "> 60 days", "> 60 days",
    ]
    assert got["5"][0] == 0


def test_order_expiry_labels_and_violations(spark):
    sec = dt.timedelta(seconds=1)
    inv = _inv(spark, [_row(product=str(i), last=D0 + d, exp=D0) for i, d in enumerate([-sec, 0 * sec, sec])])
    labels = {r["product_name"]: r["order_expiration_status"] for r in reports.order_expiry_status(inv).collect()}
    assert labels == {"0": "Order Before Expiration", "1": "order on Expiration Date", "2": "Order after Expiration"}
    assert reports.expired_order_count(inv).first()["total"] == 1
    assert [r["product_name"] for r in reports.expired_order_violations(inv).collect()] == ["2"]


def test_warehouse_shares(spark):
    rows = [_row(warehouse="A", status="Discontinued")] * 2 + [_row(warehouse="B"), _row(warehouse="C")]
    inv = _inv(spark, rows)
    assert [(r["warehouse_location"], r["total"]) for r in reports.warehouse_discontinued(inv).collect()] == [
        ("A", 2), ("B", 0), ("C", 0),
    ]
    w = reports.warehouse_health_summary(inv).first()
    assert (w["with_discontinued_pct"], w["without_discontinued_pct"], w["total"]) == (33.33, 66.67, 3)


def test_lifetime_truncates_partial_days(spark):
    h = dt.timedelta(hours=1)
    inv = _inv(spark, [_row(last=D0 - 36 * h), _row(last=D0 + 36 * h), _row(last=D0 + 400 * 24 * h)])
    assert reports.category_inventory_lifetime(inv).first()["avg_inventory_lifetime_days"] == 133.33


def test_status_ranks_keep_ties(spark):
    rows = []
    for supplier, n in [("v", 5), ("w", 4), ("x", 4), ("y", 4), ("z", 3)]:
        rows += [_row(supplier)] * n
    got = reports.top_active_suppliers(_inv(spark, rows)).collect()
    assert [(r["supplier_name"], r["active_rank"]) for r in got] == [("v", 1), ("w", 2), ("x", 2), ("y", 2)]


def test_product_ranks_rarest_first_with_ties(spark):
    rows = [_row(product=f"p{n:02d}") for n in range(1, 13) for _ in range(n)]
    got = reports.product_frequency_rank(_inv(spark, rows)).collect()
    assert [r["total"] for r in got] == list(range(1, 11))
    best = reports.best_selling_products(_inv(spark, rows)).collect()
    assert [r["total"] for r in best] == list(range(12, 2, -1))


def test_diversity_counts_names_and_months_pool_years(spark):
    rows = [
        ("a", "Dairy", "North", "W", "Active", "P1", "S-1", dt.datetime(2024, 1, 5), D0, D0),
        ("b", "Dairy", "North", "W", "Active", "P2", "S-2", dt.datetime(2025, 1, 9), D0, D0),
    ]
    inv = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    assert reports.category_supplier_diversity(inv).first()["total"] == 1
    assert reports.category_supplier_id_diversity(inv).first()["total"] == 2
    assert [tuple(r) for r in reports.monthly_receipts(inv).collect()] == [(1, 2)]
    assert [tuple(r) for r in reports.monthly_receipts_by_year(inv, 2024).collect()] == [(1, 1)]
