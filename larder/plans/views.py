"""The eight report views, published for SQL users and dashboards.

``publish_report_views`` registers them for one session, over any DataFrame.
``publish_lasting_views`` defines them in the shared catalog, where every session
finds them. All of them read one catalog table, whose location is switched once
per load, so they always show the same load. Names are those the dashboards query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import reports
from larder.sources import snapshots

VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "statistical_category": reports.category_counts,
    "statistical_supplier_name": reports.supplier_counts,
    "vw_inventory_shelf_life_analysis_": reports.shelf_life_buckets,
    "supplier_backorder_rate": reports.supplier_backorder_rate,
    "vw_expired_order_violations": reports.expired_order_violations,
    "vw_warehouse_discontinued_products": reports.warehouse_discontinued,
    "vw_category_inventory_lifetime": reports.category_inventory_lifetime,
    "supplier_status_ranking_view": reports.supplier_status_ranking,
}

TABLE = "inventory"

#: The same reports as Spark SQL, without an order: a lasting view is kept as text.
LASTING_VIEWS = {
    "statistical_category": "SELECT category, count(*) AS total FROM inventory GROUP BY category",
    "statistical_supplier_name": "SELECT supplier_name, count(*) AS total FROM inventory GROUP BY supplier_name",
    "vw_inventory_shelf_life_analysis_": """
        SELECT *,
               CAST(timestampdiff(DAY, date_received, expiration_date) AS int) AS shelf_life_days,
               CASE WHEN expiration_date < date_received THEN '> 60 days'
                    WHEN expiration_date < date_received + INTERVAL 30 DAYS THEN '30 days'
                    WHEN expiration_date < date_received + INTERVAL 60 DAYS THEN '30 - 60 days'
                    ELSE '> 60 days' END AS expiry_label
        FROM inventory""",
    "supplier_backorder_rate": """
        SELECT supplier_name, count(*) AS total_supply, count_if(status = 'Backordered') AS total_backordered,
               CAST(round(CAST(count_if(status = 'Backordered') AS decimal(20, 0)) * 100 / count(*), 2) AS double) AS backorder_pct
        FROM inventory GROUP BY supplier_name""",
    "vw_expired_order_violations": """
        SELECT product_name, product_id FROM inventory WHERE last_order_date > expiration_date""",
    "vw_warehouse_discontinued_products": """
        SELECT warehouse_location, count_if(status = 'Discontinued') AS total FROM inventory GROUP BY warehouse_location""",
    "vw_category_inventory_lifetime": """
        SELECT category,
               CAST(round(CAST(sum(timestampdiff(DAY, date_received, last_order_date)) AS decimal(20, 0))
                          / CAST(count(*) AS decimal(20, 0)), 2) AS double) AS avg_inventory_lifetime_days
        FROM inventory GROUP BY category""",
    # ranks come from the number of suppliers with each count, so no task sees all suppliers
    "supplier_status_ranking_view": """
        WITH counts AS (SELECT supplier_name, count_if(status = 'Discontinued') AS total_discontinued,
                               count_if(status = 'Active') AS total_active
                        FROM inventory GROUP BY supplier_name),
             discontinued AS (SELECT total_discontinued, 1 + sum(count(*)) OVER (ORDER BY total_discontinued DESC) - count(*) AS discontinued_rank
                              FROM counts GROUP BY total_discontinued),
             active AS (SELECT total_active, 1 + sum(count(*)) OVER (ORDER BY total_active DESC) - count(*) AS active_rank
                        FROM counts GROUP BY total_active)
        SELECT supplier_name, total_discontinued, total_active, discontinued_rank, active_rank
        FROM counts JOIN discontinued USING (total_discontinued) JOIN active USING (total_active)""",
}


def publish_report_views(inv: DataFrame) -> list[str]:
    """Register every report view over ``inv`` for this session; returns the view names."""
    for name, report in VIEWS.items():
        report(inv).createOrReplaceTempView(name)
    return list(VIEWS)


def publish_lasting_views(spark: SparkSession, table: str, database: str, location: str | None = None) -> None:
    """Let the eight views of a catalog database show the present rows of a snapshot table.

    The first call creates the database (at ``location``, if given), the catalog
    table ``inventory`` and the views. Later ones only switch the table to the new
    load, so readers see all views change together and never a missing one. A
    session that has read the views before sees the new load after ``REFRESH TABLE``.
    """
    load = snapshots.current_load(spark, table)
    if load is None:
        raise FileNotFoundError(f"no table at {table}")
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    inventory = f"`{database}`.`{TABLE}`"
    if spark.catalog.tableExists(inventory):
        spark.sql(f"ALTER TABLE {inventory} SET LOCATION '{load}'")
        spark.catalog.refreshTable(inventory)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in snapshots.read(spark, table).schema)
        spark.sql(f"CREATE TABLE {inventory} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{load}'")
    for name, query in LASTING_VIEWS.items():
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            spark.sql(f"CREATE VIEW `{database}`.`{name}` AS {query.replace('FROM inventory', f'FROM {inventory}')}")


def dashboard_figures(spark: SparkSession, database: str) -> DataFrame:
    """Every figure that the lasting views show: ``view_name``, ``item``, ``measure`` and ``value``.

    The item is the view row's category, supplier or warehouse. The two views that
    list rows are counted instead, per shelf-life label and per product id.
    """
    counted = {"vw_inventory_shelf_life_analysis_": "expiry_label", "vw_expired_order_violations": "product_id"}
    parts = []
    for name in LASTING_VIEWS:
        view = spark.table(f"`{database}`.`{name}`")
        if name in counted:
            view = view.groupBy(counted[name]).agg(F.count("*").alias("rows"))
        item, *_ = [f.name for f in view.schema if isinstance(f.dataType, T.StringType)]
        cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in view.columns if c != item]
        parts.append(view.select(F.lit(name).alias("view_name"), F.col(item).alias("item"), F.inline(F.array(*cells))))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every


def view_summary(inv: DataFrame) -> DataFrame:
    """Publish the views and report each one's name and row count, read back through SQL."""
    spark = inv.sparkSession
    names = publish_report_views(inv)
    union = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in names
    )
    return spark.sql(union)
