"""Layout of the inventory table and the spellings its exports use."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical inventory columns, in table order.
INVENTORY_COLUMNS = (
    "product_name",
    "category",
    "supplier_name",
    "warehouse_location",
    "status",
    "product_id",
    "supplier_id",
    "date_received",
    "last_order_date",
    "expiration_date",
)

TEXT_COLUMNS = INVENTORY_COLUMNS[:7]
DATE_COLUMNS = INVENTORY_COLUMNS[7:]

# What some exports also hold about the stock. Prices are text such as `$4.50`.
STOCK_COLUMNS = ("stock_quantity", "reorder_level", "unit_price", "sales_volume", "turnover_rate")
FIGURE_COLUMNS = ("stock_quantity", "reorder_level", "sales_volume", "turnover_rate")

# Declared layout of the loaded table: every column NOT NULL, timestamps
# without a time zone.
INVENTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), False) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType(), False) for c in DATE_COLUMNS]
)

# Longest text each column may hold, in characters, trailing spaces ignored.
MAX_LENGTHS = {
    "product_name": 50,
    "category": 50,
    "supplier_name": 50,
    "warehouse_location": 50,
    "status": 20,
    "product_id": 30,
    "supplier_id": 30,
}

# Export header spellings, in export order (the category header is
# misspelt at the source and kept that way in raw data).
RAW_DATA_COLUMNS = (
    "Product_Name",
    "Catagory",
    "Supplier_Name",
    "Warehouse_Location",
    "Status_",
    "Product_ID",
    "Supplier_ID",
    "Date_Received",
    "Last_Order_Date",
    "Expiration_Date",
)

RAW_DATE_COLUMNS = ("Date_Received", "Last_Order_Date", "Expiration_Date")

# Columns of the raw export that describe where a line came from rather
# than the stock it describes.
RAW_ORDER_KEY = "row_no"
RAW_LINEAGE_COLUMNS = ("row_no", "file_name", "exported_at")

# Lower-cased header spellings seen in exports and the canonical column
# each one means.
HEADER_ALIASES = {
    "catagory": "category",
    "category": "category",
    "status_": "status",
    "status": "status",
    "warehouse_locations": "warehouse_location",
}

RAW_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RAW_DATA_COLUMNS]
)


def canonical_name(name: str) -> str:
    """Map one header to its canonical lower-case column name."""
    lowered = name.lower()
    return HEADER_ALIASES.get(lowered, lowered)
