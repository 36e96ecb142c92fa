"""Reading the inventory tables stored as Parquet.

Each table is one Parquet dataset named after the table inside a data
folder. Reads never add filters, samples or limits; Catalyst prunes columns
and pushes filters of the calling query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schema import INVENTORY_COLUMNS

RAW_EXPORT = "stock_raw"
INVENTORY = "stock_loaded"
MEASURES = "stock_measures"
CSV_LINES = "stock_csv_lines"
WIDE_CSV_LINES = "stock_wide_csv_lines"
STATUS_EXPORTS = "stock_status_exports"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the loaded inventory table, its ten columns in order."""
    return read_table(spark, data_dir, INVENTORY).select(*INVENTORY_COLUMNS)
