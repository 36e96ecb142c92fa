"""Supply-chain reports over the loaded inventory table.

Each report is a ``DataFrame -> DataFrame`` function of the inventory
table (canonical column names). One row of the table is one stocked item
line; there is no quantity column, so reports count rows or measure spans
between dates. Keys and statuses are compared exactly: case and white
space matter.

Grouped reports put all of their counts in one aggregate, which Spark
splits into a map-side partial aggregate and a final aggregate, so a key
holding a large share of the rows never reaches one task unreduced.
Global ranks use the histogram rank in ``larder.operators.ranking``
instead of a one-partition window over all groups. Sorting happens once,
as the last step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import (
    LABEL_30,
    LABEL_60,
    LABEL_EXPIRED,
    days,
    exact_mean_2dp,
    order_expiry_label,
    pct,
    remaining_label,
    span_label,
    to_number,
    whole_days,
)
from larder.operators.ranking import rank_by_count, rank_by_counts
from larder.schema import INVENTORY_COLUMNS

BACKORDERED = "Backordered"
DISCONTINUED = "Discontinued"
ACTIVE = "Active"

# Risk tiers compare the rounded backorder rate with these bounds.
HIGH_RISK_ABOVE = 50.0
LOW_RISK_BELOW = 16.67

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def _count_rows() -> Column:
    return F.count(F.lit(1))


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


# -- previews and plain counts ---------------------------------------------


def inventory_preview(inv: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the table, unchanged, for a quick look."""
    return inv.select(*INVENTORY_COLUMNS).limit(n)


def _counts_by(inv: DataFrame, key: str) -> DataFrame:
    return (
        inv.groupBy(key)
        .agg(_count_rows().alias("total"))
        .orderBy(F.col("total").asc(), F.col(key).asc())
    )


def category_counts(inv: DataFrame) -> DataFrame:
    """Rows per category, ascending by count (view statistical_category)."""
    return _counts_by(inv, "category")


def supplier_counts(inv: DataFrame) -> DataFrame:
    """Rows per supplier name, ascending (view statistical_supplier_name)."""
    return _counts_by(inv, "supplier_name")


def status_counts(inv: DataFrame) -> DataFrame:
    """Rows per status value, unexpected spellings included, ascending."""
    return _counts_by(inv, "status")


def _product_ranks(inv: DataFrame, k: int, descending: bool) -> DataFrame:
    totals = inv.groupBy("product_name").agg(_count_rows().alias("total"))
    ranked = rank_by_count(totals, "total", "frequency_rank", descending=descending)
    return (
        ranked.where(F.col("frequency_rank") <= k)
        .select("product_name", "total", "frequency_rank")
        .orderBy("frequency_rank", "product_name")
    )


def product_frequency_rank(inv: DataFrame, k: int = 10) -> DataFrame:
    """Product names ranked by row count ascending, ranks up to ``k``.

    This is the published "top sellers" query, which ranks the rarest
    products first; boundary ties are all kept.
    """
    return _product_ranks(inv, k, descending=False)


def best_selling_products(inv: DataFrame, k: int = 10) -> DataFrame:
    """Product names ranked by row count descending, ranks up to ``k``."""
    return _product_ranks(inv, k, descending=True)


# -- shelf life and expiry -------------------------------------------------


def shelf_life_buckets(inv: DataFrame) -> DataFrame:
    """Every row with its whole-day shelf life and shelf-life label.

    The label compares the exact span from receipt to expiry, not the
    truncated days, so minus one hour is '> 60 days' although it truncates
    to zero days (view vw_inventory_shelf_life_analysis_).
    """
    return inv.select(
        *INVENTORY_COLUMNS,
        whole_days("date_received", "expiration_date").alias("shelf_life_days"),
        span_label("date_received", "expiration_date").alias("expiry_label"),
    )


def _short_life_counts(inv: DataFrame, key: str) -> DataFrame:
    label = span_label("date_received", "expiration_date")
    return inv.groupBy(key).agg(
        F.count_if(label == LABEL_30).alias("total_expiring_30_days"),
        F.count_if(label == LABEL_60).alias("total_expiring_60_days"),
    )


def expiry_risk_by_category(inv: DataFrame) -> DataFrame:
    """Rows per category in the two disjoint short shelf-life buckets."""
    return _short_life_counts(inv, "category")


def expiry_risk_by_warehouse(inv: DataFrame) -> DataFrame:
    """Rows per warehouse in the two disjoint short shelf-life buckets."""
    return _short_life_counts(inv, "warehouse_location")


def expiring_as_of(inv: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every row labelled by time left until expiry at ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    return inv.select(
        *INVENTORY_COLUMNS,
        F.timestamp_diff("DAY", at, F.col("expiration_date")).cast("int").alias("days_remaining"),
        remaining_label(at, "expiration_date").alias("expiry_label"),
    )


def _as_of_counts(inv: DataFrame, key: str, as_of: dt.datetime) -> DataFrame:
    label = remaining_label(F.lit(as_of).cast("timestamp_ntz"), "expiration_date")
    return inv.groupBy(key).agg(
        F.count_if(label == LABEL_EXPIRED).alias("total_expired"),
        F.count_if(label == LABEL_30).alias("total_expiring_30_days"),
        F.count_if(label == LABEL_60).alias("total_expiring_60_days"),
    )


def expiry_risk_as_of_by_category(
    inv: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rows per category already expired, or expiring within 30 or 30-60 days."""
    return _as_of_counts(inv, "category", as_of)


def expiry_risk_as_of_by_warehouse(
    inv: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rows per warehouse already expired, or expiring within 30 or 30-60 days."""
    return _as_of_counts(inv, "warehouse_location", as_of)


# -- suppliers --------------------------------------------------------------


def _supplier_rates(inv: DataFrame) -> DataFrame:
    return (
        inv.groupBy("supplier_name")
        .agg(
            _count_rows().alias("total_supply"),
            F.count_if(_is(BACKORDERED)).alias("total_backordered"),
        )
        .withColumn("backorder_pct", pct("total_backordered", "total_supply"))
    )


def supplier_backorder_rate(inv: DataFrame) -> DataFrame:
    """Share of each supplier's rows that are backordered, highest first."""
    return _supplier_rates(inv).orderBy(F.col("backorder_pct").desc(), F.col("supplier_name"))


def fully_backordered_suppliers(inv: DataFrame) -> DataFrame:
    """Suppliers whose every row is backordered."""
    return (
        _supplier_rates(inv)
        .where(F.col("total_backordered") == F.col("total_supply"))
        .orderBy("supplier_name")
    )


def risk_tier(rate: Column, closed: bool = False) -> Column:
    """'high' above 50, 'medium' between, 'low' below 16.67 (rounded rate).

    With ``closed=False`` rates of exactly 16.67 and 50.00 fall in no tier,
    as the published query has it; ``closed=True`` counts both as medium.
    """
    hi, lo = F.lit(HIGH_RISK_ABOVE), F.lit(LOW_RISK_BELOW)
    medium = (rate >= lo) & (rate <= hi) if closed else (rate > lo) & (rate < hi)
    return (
        F.when(rate > hi, F.lit("high"))
        .when(medium, F.lit("medium"))
        .when(rate < lo, F.lit("low"))
    )


def _risk_summary(inv: DataFrame, closed: bool) -> DataFrame:
    tier = risk_tier(F.col("backorder_pct"), closed)
    counts = _supplier_rates(inv).agg(
        F.count_if(tier == "high").alias("high_risk"),
        F.count_if(tier == "medium").alias("medium_risk"),
        F.count_if(tier == "low").alias("low_risk"),
        _count_rows().alias("total"),
    )
    return counts.select(
        "high_risk",
        pct("high_risk", "total").alias("high_risk_pct"),
        "medium_risk",
        pct("medium_risk", "total").alias("medium_risk_pct"),
        "low_risk",
        pct("low_risk", "total").alias("low_risk_pct"),
        "total",
    )


def supplier_risk_summary(inv: DataFrame) -> DataFrame:
    """Suppliers per backorder-risk tier and each tier's share of all.

    Rates of exactly 16.67 and 50.00 are in no tier but count in the total,
    so the shares can sum below 100. Empty input gives null shares.
    """
    return _risk_summary(inv, closed=False)


def supplier_risk_closed_tiers(inv: DataFrame) -> DataFrame:
    """As ``supplier_risk_summary`` with 16.67 and 50.00 counted as medium."""
    return _risk_summary(inv, closed=True)


def _status_ranks(inv: DataFrame) -> DataFrame:
    counts = inv.groupBy("supplier_name").agg(
        F.count_if(_is(DISCONTINUED)).alias("total_discontinued"),
        F.count_if(_is(ACTIVE)).alias("total_active"),
    )
    ranked = rank_by_counts(counts, {"total_discontinued": "discontinued_rank", "total_active": "active_rank"})
    return ranked.select(
        "supplier_name", "total_discontinued", "total_active", "discontinued_rank", "active_rank"
    )


def supplier_status_ranking(inv: DataFrame) -> DataFrame:
    """Every supplier ranked by discontinued and by active row counts.

    Both ranks are taken over all suppliers (view supplier_status_ranking_view).
    """
    return _status_ranks(inv).orderBy("discontinued_rank", "supplier_name")


def top_active_suppliers(inv: DataFrame, k: int = 3) -> DataFrame:
    """Suppliers with active rank up to ``k``, ties included."""
    return _status_ranks(inv).where(F.col("active_rank") <= k).orderBy("active_rank", "supplier_name")


def top_discontinued_suppliers(inv: DataFrame, k: int = 3) -> DataFrame:
    """Suppliers with discontinued rank up to ``k``, ties included."""
    return (
        _status_ranks(inv)
        .where(F.col("discontinued_rank") <= k)
        .orderBy("discontinued_rank", "supplier_name")
    )


# -- orders after expiry ----------------------------------------------------


def order_expiry_status(inv: DataFrame) -> DataFrame:
    """Every row labelled by whether its last order preceded expiry."""
    return inv.select(
        *INVENTORY_COLUMNS,
        whole_days("expiration_date", "last_order_date").alias("days_after_expiration"),
        order_expiry_label("last_order_date", "expiration_date").alias("order_expiration_status"),
    )


def _violation() -> Column:
    return F.col("last_order_date") > F.col("expiration_date")


def expired_order_violations(inv: DataFrame) -> DataFrame:
    """Items last ordered strictly after expiry, repeats kept."""
    return inv.where(_violation()).select("product_name", "product_id")


def expired_order_count(inv: DataFrame) -> DataFrame:
    """Number of rows last ordered strictly after expiry."""
    return inv.agg(F.count_if(_violation()).alias("total"))


# -- warehouses ---------------------------------------------------------------


def _discontinued_by_warehouse(inv: DataFrame) -> DataFrame:
    return inv.groupBy("warehouse_location").agg(F.count_if(_is(DISCONTINUED)).alias("total"))


def warehouse_discontinued(inv: DataFrame) -> DataFrame:
    """Discontinued rows per warehouse, zeros included, highest first."""
    return _discontinued_by_warehouse(inv).orderBy(
        F.col("total").desc(), F.col("warehouse_location")
    )


def warehouse_health_summary(inv: DataFrame) -> DataFrame:
    """Number and share of warehouses holding any discontinued rows."""
    counts = _discontinued_by_warehouse(inv).agg(
        F.count_if(F.col("total") > 0).alias("with_discontinued"),
        F.count_if(F.col("total") <= 0).alias("without_discontinued"),
        _count_rows().alias("total"),
    )
    return counts.select(
        "with_discontinued",
        pct("with_discontinued", "total").alias("with_discontinued_pct"),
        "without_discontinued",
        pct("without_discontinued", "total").alias("without_discontinued_pct"),
        "total",
    )


# -- categories and seasonality --------------------------------------------


def _lifetime_aggs() -> list[Column]:
    d = whole_days("date_received", "last_order_date")
    return [F.sum(d).alias("_days"), F.count(d).alias("_n")]


def category_inventory_lifetime(inv: DataFrame) -> DataFrame:
    """Mean whole days from receipt to last order per category, 2 places."""
    return (
        inv.groupBy("category")
        .agg(*_lifetime_aggs())
        .select(
            "category",
            exact_mean_2dp("_days", "_n").alias("avg_inventory_lifetime_days"),
        )
        .orderBy(F.col("avg_inventory_lifetime_days").desc(), F.col("category"))
    )


def _distinct_per_category(inv: DataFrame, key: str) -> DataFrame:
    return (
        inv.groupBy("category")
        .agg(F.count_distinct(key).alias("total"))
        .orderBy(F.col("total").desc(), F.col("category"))
    )


def category_supplier_diversity(inv: DataFrame) -> DataFrame:
    """Distinct supplier names per category, as the published query counts."""
    return _distinct_per_category(inv, "supplier_name")


def category_supplier_id_diversity(inv: DataFrame) -> DataFrame:
    """Distinct supplier ids per category."""
    return _distinct_per_category(inv, "supplier_id")


def category_supplier_diversity_approx(inv: DataFrame, size_log2: int = 14) -> DataFrame:
    """Estimated distinct supplier names per category, from one sketch each.

    For tables too large for an exact distinct count: a sketch of fixed size
    per category instead of a shuffle of every (category, name) pair. Counts
    of some hundreds are exact, since small sketches keep the names' hashes;
    larger ones are within about 1%.
    """
    return (
        inv.groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("supplier_name", size_log2)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("category"))
    )


def monthly_receipts(inv: DataFrame, year: int | None = None) -> DataFrame:
    """Rows received per month number, all years pooled unless ``year`` is set."""
    rows = inv.where(F.col("date_received").isNotNull())
    if year is not None:
        rows = rows.where(F.year("date_received") == F.lit(year))
    return (
        rows.groupBy(F.month("date_received").alias("month"))
        .agg(_count_rows().alias("total"))
        .orderBy(F.col("total").desc(), F.col("month"))
    )


def monthly_receipts_by_year(inv: DataFrame, year: int = 2024) -> DataFrame:
    """Rows received per month within one calendar year."""
    return monthly_receipts(inv, year=year)


# -- dashboard scorecards -------------------------------------------------------


def category_scorecard(inv: DataFrame) -> DataFrame:
    """One row per category: counts, expiry risk, mean lifetime, suppliers."""
    label = span_label("date_received", "expiration_date")
    return inv.groupBy("category").agg(
        _count_rows().alias("total"),
        F.count_if(label == LABEL_30).alias("total_expiring_30_days"),
        F.count_if(label == LABEL_60).alias("total_expiring_60_days"),
        exact_mean_2dp(
            F.sum(whole_days("date_received", "last_order_date")),
            F.count(whole_days("date_received", "last_order_date")),
        ).alias("avg_inventory_lifetime_days"),
        F.count_distinct("supplier_name").alias("supplier_names"),
    )


def supplier_scorecard(inv: DataFrame) -> DataFrame:
    """One row per supplier: backorder rate, risk tier and status ranks."""
    counts = (
        inv.groupBy("supplier_name")
        .agg(
            _count_rows().alias("total_supply"),
            F.count_if(_is(BACKORDERED)).alias("total_backordered"),
            F.count_if(_is(ACTIVE)).alias("total_active"),
            F.count_if(_is(DISCONTINUED)).alias("total_discontinued"),
        )
        .withColumn("backorder_pct", pct("total_backordered", "total_supply"))
        .withColumn("risk_tier", risk_tier(F.col("backorder_pct")))
    )
    ranked = rank_by_count(counts, "total_active", "active_rank")
    ranked = rank_by_count(ranked, "total_discontinued", "discontinued_rank")
    return ranked.select(
        "supplier_name",
        "total_supply",
        "total_backordered",
        "backorder_pct",
        "risk_tier",
        "total_active",
        "total_discontinued",
        "active_rank",
        "discontinued_rank",
    )


def warehouse_scorecard(inv: DataFrame) -> DataFrame:
    """One row per warehouse: stock, discontinued, short shelf life, late orders."""
    label = span_label("date_received", "expiration_date")
    return inv.groupBy("warehouse_location").agg(
        _count_rows().alias("total"),
        F.count_if(_is(DISCONTINUED)).alias("total_discontinued"),
        F.count_if(label == LABEL_30).alias("total_expiring_30_days"),
        F.count_if(label == LABEL_60).alias("total_expiring_60_days"),
        F.count_if(_violation()).alias("expired_orders"),
    )


def clearance_plan(stock: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Products to sell off before they expire, per category, with the units and value at stake.

    Rows that expire within 60 days of ``as_of`` count. ``category_rank`` puts the category
    with most such rows first. ``stock`` has the inventory columns, ``stock_quantity`` and
    ``unit_price`` (text, with or without ``$``); what is missing there adds nothing.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    expiring = stock.where((F.col("expiration_date") >= at) & (F.col("expiration_date") < at + days(60)))
    price = to_number(F.regexp_replace("unit_price", r"^\$", ""))
    soon = F.col("expiration_date") < at + days(30)
    products = expiring.groupBy("category", "product_name").agg(
        F.count_if(soon).alias("total_expiring_30_days"),
        F.count_if(~soon).alias("total_expiring_60_days"),
        F.coalesce(F.sum("stock_quantity"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.col("stock_quantity") * price), F.lit(0.0)).alias("stock_value"),
        F.min("expiration_date").alias("first_expiration"),
    )
    totals = products.groupBy("category").agg(F.sum(F.col("total_expiring_30_days") + F.col("total_expiring_60_days")).alias("_rows"))
    ranked = rank_by_count(totals, "_rows", "category_rank").select("category", "category_rank")
    columns = [c for c in products.columns if c not in ("category", "product_name")]
    found = products.join(ranked, "category").select("category", "category_rank", "product_name", *columns)
    return found.orderBy("category_rank", "category", F.desc("stock_value"), "product_name")
