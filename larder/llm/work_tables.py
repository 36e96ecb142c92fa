"""Intermediate tables that every executor can read again.

They lie in the folder the cluster names in ``spark.checkpoint.dir``, so what
has been worked out survives the loss of the executors that did it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import scratch_table


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new work table and read them from there."""
    path = scratch_table(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key(rows: DataFrame, first: str) -> Column:
    """Names each row by the column ``first``, then by hashes of all columns.

    Rows with the same key are equal throughout, whether or not ``first`` repeats or
    is null. Keys sort by ``first``, null ones last.
    """
    cells = [*[F.col(c).isNull() for c in rows.columns], *rows.columns]
    hashes = [F.xxhash64(F.lit(seed), *cells).alias(f"hash_{seed}") for seed in (1, 2)]
    return F.struct(F.col(first).isNull().alias("missing"), F.col(first).alias("first"), *hashes)
