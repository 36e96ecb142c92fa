"""Writing inventory rows to their destination tables.

``table_append`` and ``table_full_refresh`` write snapshot tables (see
``larder.sources.snapshots``): columns are matched by name, no order key is
written, and the table's columns survive every refresh. ``jdbc_full_refresh``
replaces an external database table's rows while keeping its definition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.contract import schema_contract
from larder.schema import INVENTORY_COLUMNS, INVENTORY_SCHEMA
from larder.sources import snapshots


class ContractViolation(ValueError):
    """Rows break the table contract; nothing was written."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        self.violations = violations
        listed = ", ".join(f"{c}.{r}={n}" for (c, r), n in sorted(violations.items()))
        super().__init__(f"rows break the table contract: {listed}")


def contract_violations(df: DataFrame) -> dict[tuple[str, str], int]:
    """Non-zero violation counts per (column, rule); one aggregate, 17 numbers back."""
    found = schema_contract(df).where(F.col("violations") > 0).collect()
    return {(r["column_name"], r["rule"]): r["violations"] for r in found}


def validate(df: DataFrame) -> None:
    broken = contract_violations(df)
    if broken:
        raise ContractViolation(broken)


def table_append(df: DataFrame, table: str, schema: T.StructType = INVENTORY_SCHEMA) -> None:
    """Append rows by column name, creating the table with ``schema`` if missing."""
    snapshots.append(df, table, schema)


def table_full_refresh(
    df: DataFrame, table: str, schema: T.StructType = INVENTORY_SCHEMA, check: bool = True
) -> None:
    """Replace the table's rows with ``df``, keeping its columns.

    Creates the table if it does not exist. With ``check`` the rows are
    validated against the contract before anything is written; a rejected
    or stopped refresh leaves the earlier rows in place.
    """
    snapshots.create(df.sparkSession, table, schema)
    if check:
        validate(df)
    snapshots.replace(df, table)


def jdbc_full_refresh(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    writers: int = 8,
    check: bool = True,
) -> None:
    """Replace the rows of an existing database table, keeping its definition.

    Rows are first validated, then written in parallel batches (``writers``
    connections, ``batch_size`` rows per statement) into a staging table.
    The target is only touched by one transaction on the driver that
    deletes its rows and copies the staging rows in, so a rejected load
    leaves the earlier rows; the table itself is never dropped.
    """
    if check:
        validate(df)
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    (
        df.select(*INVENTORY_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", staging)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(writers))
        .options(**props)
        .mode("errorifexists")
        .save()
    )
    columns = ", ".join(INVENTORY_COLUMNS)
    jvm = df.sparkSession.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table}")
            stmt.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            # The staging table was created by this call.
            stmt.executeUpdate(f"DROP TABLE {staging}")
            stmt.close()
    finally:
        conn.close()
