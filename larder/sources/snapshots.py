"""Tables that can be replaced while they are being read.

Spark's file ``overwrite`` deletes the old files before the new ones are
complete. So each load is written by Spark to a new folder of the table, and a
one-line pointer file is then switched to it. Readers see the earlier load
or the new one, never a part of it, and a load that stopped half-way is a
folder that nobody reads. Appended rows are written out of sight and join the
current load by one rename.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.sources.fs import ClusterFs

POINTER = "_current"


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def current_load(spark: SparkSession, table: str) -> str | None:
    """The folder with the table's present rows; None if there is no table."""
    fs = ClusterFs(spark, table)
    pointer = f"{table}/{POINTER}"
    return f"{table}/{fs.read_text(pointer).strip()}" if fs.exists(pointer) else None


def exists(spark: SparkSession, table: str) -> bool:
    return current_load(spark, table) is not None


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's present rows."""
    load = current_load(spark, table)
    if load is None:
        raise FileNotFoundError(f"no table at {table}")
    return spark.read.option("recursiveFileLookup", True).parquet(load)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack declared columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_load(df: DataFrame, table: str, schema: T.StructType) -> str:
    """Write rows to a new load that no reader sees yet; return its folder."""
    load = f"{table}/{new_run_id()}"
    conform(df, schema).write.option("compression", "zstd").mode("errorifexists").parquet(f"{load}/first")
    return load


def publish(spark: SparkSession, table: str, load: str) -> None:
    """Make a written load the table's contents."""
    ClusterFs(spark, table).replace_text(f"{table}/{POINTER}", load.rsplit("/", 1)[1])


def add_load(spark: SparkSession, table: str, load: str) -> str:
    """Add the rows of a written load to the table's present ones; return the folder they are in from then on."""
    current = current_load(spark, table)
    if current is None:
        publish(spark, table, load)
        return f"{load}/first"
    part = f"{current}/{new_run_id()}"
    if not ClusterFs(spark, table).rename(f"{load}/first", part):
        raise OSError(f"could not add the rows written to {load}")
    return part


def create(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty table unless it exists."""
    if not exists(spark, table):
        publish(spark, table, write_load(spark.createDataFrame([], schema), table, schema))


def replace(df: DataFrame, table: str, schema: T.StructType | None = None) -> None:
    """Replace the table's rows with ``df``, in the table's own layout unless another is given."""
    spark = df.sparkSession
    publish(spark, table, write_load(df, table, schema or read(spark, table).schema))


def append(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Add ``df`` by column name, creating the table with ``schema`` if missing."""
    spark = df.sparkSession
    create(spark, table, schema)
    load = current_load(spark, table)
    part = new_run_id()
    conform(df, read(spark, table).schema).write.option("compression", "zstd").mode("errorifexists").parquet(f"{load}/_{part}")
    if not ClusterFs(spark, table).rename(f"{load}/_{part}", f"{load}/{part}"):
        raise OSError(f"could not add the rows written to {load}/_{part}")
