"""Runnable queries: each reads the tables in a data folder and returns a DataFrame.

A data folder holds one Parquet dataset per table (``stock_raw``,
``stock_loaded``, ``stock_measures``, ``stock_csv_lines``). Every function
here takes ``(spark, data_dir)``, reads whole tables and composes the
library's operators; nothing is collected except small per-column
decisions that shape the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import cleaning, imputation, profiling
from larder.plans import audits, refresh, reports, status_history, views
from larder.schema import (
    INVENTORY_COLUMNS,
    RAW_DATA_COLUMNS,
    RAW_DATE_COLUMNS,
    RAW_ORDER_KEY,
)
from larder.sources import csv_text, sinks, snapshots
from larder.sources.sinks import ContractViolation
from larder.sources.tables import (
    CSV_LINES,
    INVENTORY,
    MEASURES,
    RAW_EXPORT,
    STATUS_EXPORTS,
    WIDE_CSV_LINES,
    read_table,
    table_scan as _table_scan,
)
from larder.workspace import scratch_table


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVENTORY)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_EXPORT)


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEASURES)


def _measure_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != RAW_ORDER_KEY]


# -- profiling of the raw export ----------------------------------------------


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.head(_raw(spark, data_dir), RAW_ORDER_KEY, 5)


def profile_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.tail(_raw(spark, data_dir), RAW_ORDER_KEY, 5)


def profile_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_strings(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def profile_strings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact distinct counts come with the commonest values, so an estimate would save nothing."""
    return profiling.profile_strings(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _measures(spark, data_dir)
    return profiling.profile_numeric(df, profiling.numeric_columns(df, exclude=[RAW_ORDER_KEY]))


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _measures(spark, data_dir)
    return profiling.profile_numeric(df, profiling.numeric_columns(df, exclude=[RAW_ORDER_KEY]), approx=True)


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_schema(_measures(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_columns(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-cleaning quality report as one long table of findings.

    Sections: head and tail rows (as JSON), the text and numeric profiles,
    the columns holding nulls, null counts and the duplicate count.
    """
    return profiling.quality_report(_raw(spark, data_dir), _measures(spark, data_dir))


# -- cleaning -------------------------------------------------------------------


def null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_policy(_raw(spark, data_dir), RAW_DATA_COLUMNS)


def null_policy_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_policy(_raw(spark, data_dir), RAW_DATA_COLUMNS, inclusive=True)


def _raw_actions(raw: DataFrame) -> dict[str, list[str]]:
    return cleaning.policy_columns(cleaning.null_policy(raw, RAW_DATA_COLUMNS))


def drop_sparse_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cleaning.drop_sparse_nulls(raw, _raw_actions(raw)[cleaning.DROP])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _measures(spark, data_dir)
    return cleaning.select_by_type(df, df.columns, "numeric")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    actions = _raw_actions(raw)
    kept = cleaning.drop_sparse_nulls(raw, actions[cleaning.DROP])
    text = [c for c in actions[cleaning.IMPUTE] if dict(raw.dtypes)[c] == "string"]
    return cleaning.impute_mode(kept, text)


def _sparse_numeric_features(df: DataFrame) -> list[str]:
    """Numeric data columns whose null share (NaN included) is over 5%."""
    numeric = profiling.numeric_columns(df, exclude=[RAW_ORDER_KEY])
    return cleaning.policy_columns(cleaning.null_policy(df, numeric))[cleaning.IMPUTE]


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the sparse numeric stock figures from the ten nearest rows."""
    df = _measures(spark, data_dir)
    return imputation.impute_knn(df, _sparse_numeric_features(df), order_key=RAW_ORDER_KEY, k=10)


def impute_knn_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour imputation with donors taken only from the same category."""
    df = _measures(spark, data_dir)
    return imputation.impute_knn(
        df, _sparse_numeric_features(df), order_key=RAW_ORDER_KEY, k=10, block_by="Catagory"
    )


def clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric stock figures cleaned: policy, drop, imputation, dedupe, renaming."""
    df = _measures(spark, data_dir)
    cleaned = cleaning.clean(df, _measure_columns(df), [RAW_ORDER_KEY])
    return cleaned


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_rows(_raw(spark, data_dir), RAW_DATA_COLUMNS, [RAW_ORDER_KEY])


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = cleaning.parse_dates(_raw(spark, data_dir), RAW_DATE_COLUMNS)
    return cleaning.normalize_columns(parsed.select(RAW_ORDER_KEY, *RAW_DATE_COLUMNS))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_columns(_raw(spark, data_dir))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.clean_export(_raw(spark, data_dir))


def fresh_expiry_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry risk per category straight from the cleaned raw export, in one job."""
    return reports.expiry_risk_by_category(refresh.clean_export(_raw(spark, data_dir)))


# -- CSV input ---------------------------------------------------------------


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the inventory CSV files as text, keyed by file and line; malformed ones are set aside and counted."""
    lines = _csv_lines(spark, data_dir)
    refresh.keep_malformed(lines, INVENTORY_COLUMNS, scratch_table(spark, "malformed"))
    return csv_text.parse_lines(lines)


def column_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, dates and other text in each column of the CSV files with stock figures."""
    lines = read_table(spark, data_dir, WIDE_CSV_LINES)
    columns = csv_text.header_columns(lines)
    return audits.column_type_audit(csv_text.parse_lines(lines, columns=columns), columns)


# -- loading -----------------------------------------------------------------------


def etl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty table from the raw export, failing on contract breaks.

    Returns the table's rows after the run: unchanged (empty) when the run
    was rejected.
    """
    target = scratch_table(spark, "inventory")
    snapshots.create(spark, target, refresh.INVENTORY_SCHEMA)
    try:
        refresh.refresh(_raw(spark, data_dir), target)
    except ContractViolation as err:
        print(f"refresh rejected: {err}")
    return snapshots.read(spark, target)


def etl_refresh_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty table, loading passing rows and quarantining the rest."""
    target = scratch_table(spark, "inventory")
    quarantine = scratch_table(spark, "quarantine")
    refresh.refresh(_raw(spark, data_dir), target, quarantine, refresh.QUARANTINE)
    return snapshots.read(spark, target)


def csv_etl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty table from the inventory CSV files, quarantining breaking rows."""
    target = scratch_table(spark, "inventory")
    quarantine = scratch_table(spark, "quarantine")
    malformed = scratch_table(spark, "malformed")
    refresh.refresh_from_csv(_csv_lines(spark, data_dir), malformed, target, quarantine, refresh.QUARANTINE)
    return snapshots.read(spark, target)


def full_csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty table from CSV files that also hold stock figures: text, numbers and dates together."""
    tables = [scratch_table(spark, name) for name in ("malformed", "inventory", "quarantine")]
    refresh.refresh_from_csv(read_table(spark, data_dir, WIDE_CSV_LINES), *tables, refresh.QUARANTINE)
    return snapshots.read(spark, tables[1])


def clearance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to sell off before they expire, from the freshly loaded CSV files with stock figures."""
    return reports.clearance_plan(full_csv_refresh(spark, data_dir))


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the rows of each export file: dropped, repeated, quarantined or loaded."""
    return refresh.reconcile(_raw(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a table, publish the lasting report views over it, and read them from another session."""
    target, quarantine, place = (scratch_table(spark, name) for name in ("inventory", "quarantine", "dashboard"))
    refresh.refresh(_raw(spark, data_dir), target, quarantine, refresh.QUARANTINE)
    database = place.rsplit("/", 1)[1].replace("-", "_").lower()
    views.publish_lasting_views(spark, target, database, place)
    return views.dashboard_figures(spark.newSession(), database)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loaded inventory rows to a table that does not exist yet; read it back."""
    target = scratch_table(spark, "inventory")
    sinks.table_append(_table_scan(spark, data_dir), target)
    return snapshots.read(spark, target)


# -- inventory reports --------------------------------------------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_scan(spark, data_dir)


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight report views over the loaded table; list them with their row counts."""
    return views.view_summary(_inventory(spark, data_dir))


def inventory_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_preview(_inventory(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_counts(_inventory(spark, data_dir))


def supplier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_counts(_inventory(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_counts(_inventory(spark, data_dir))


def product_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_frequency_rank(_inventory(spark, data_dir))


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.best_selling_products(_inventory(spark, data_dir))


def shelf_life_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shelf_life_buckets(_inventory(spark, data_dir))


def expiry_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiry_risk_by_category(_inventory(spark, data_dir))


def expiry_risk_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiry_risk_by_warehouse(_inventory(spark, data_dir))


def expiring_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiring_as_of(_inventory(spark, data_dir))


def expiry_risk_as_of_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiry_risk_as_of_by_category(_inventory(spark, data_dir))


def expiry_risk_as_of_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiry_risk_as_of_by_warehouse(_inventory(spark, data_dir))


def supplier_backorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_backorder_rate(_inventory(spark, data_dir))


def fully_backordered_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fully_backordered_suppliers(_inventory(spark, data_dir))


def supplier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_risk_summary(_inventory(spark, data_dir))


def supplier_risk_closed_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_risk_closed_tiers(_inventory(spark, data_dir))


def order_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_expiry_status(_inventory(spark, data_dir))


def expired_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expired_order_violations(_inventory(spark, data_dir))


def expired_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expired_order_count(_inventory(spark, data_dir))


def warehouse_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_discontinued(_inventory(spark, data_dir))


def warehouse_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_health_summary(_inventory(spark, data_dir))


def category_inventory_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_inventory_lifetime(_inventory(spark, data_dir))


def supplier_status_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_status_ranking(_inventory(spark, data_dir))


def top_active_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_active_suppliers(_inventory(spark, data_dir))


def top_discontinued_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_discontinued_suppliers(_inventory(spark, data_dir))


def category_supplier_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_supplier_diversity(_inventory(spark, data_dir))


def category_supplier_id_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_supplier_id_diversity(_inventory(spark, data_dir))


def category_supplier_diversity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_supplier_diversity_approx(_inventory(spark, data_dir))


def monthly_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_receipts(_inventory(spark, data_dir))


def monthly_receipts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_receipts_by_year(_inventory(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_scorecard(_inventory(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_scorecard(_inventory(spark, data_dir))


def warehouse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_scorecard(_inventory(spark, data_dir))


def supplier_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.supplier_identity_conflicts(_inventory(spark, data_dir))


def status_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.status_spelling_audit(_inventory(spark, data_dir))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock figures far outside the middle half of their column."""
    df = _measures(spark, data_dir)
    return profiling.measure_outliers(df, profiling.numeric_columns(df, exclude=[RAW_ORDER_KEY]), RAW_ORDER_KEY)


def daily_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in each stock status at the end of every day, and those that entered it."""
    return status_history.daily_status_trend(read_table(spark, data_dir, STATUS_EXPORTS))


def supplier_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record for the ids and names that mean the same supplier."""
    return audits.supplier_master(_inventory(spark, data_dir))


def export_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data problems of each export file, per column."""
    return audits.export_quality_trend(_raw(spark, data_dir))


def late_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late files of both kinds of export."""
    statuses = read_table(spark, data_dir, STATUS_EXPORTS)
    return audits.late_export_files(_raw(spark, data_dir), RAW_EXPORT).union(
        audits.late_export_files(statuses, STATUS_EXPORTS)
    )


def supplier_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.supplier_replacements(_inventory(spark, data_dir))
