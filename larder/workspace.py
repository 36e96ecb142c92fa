"""Where jobs put tables they create for their own use.

Work tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, never in a machine-local temporary folder, so
every executor and a restarted driver see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from larder.sources.snapshots import new_run_id


def work_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_table(spark: SparkSession, name: str) -> str:
    """A fresh, unused table location for one run."""
    return f"{work_root(spark)}/larder-tables/{name}-{new_run_id()}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to a work table and read from there, so that lost executors cost no recomputation.

    They are worked out once and lie there compressed.
    """
    spark = df.sparkSession
    table = scratch_table(spark, "rows")
    df.write.option("compression", "zstd").parquet(table)
    return spark.read.schema(df.schema).parquet(table)


def checkpointed_with_counts(df: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """As ``checkpointed``, with aggregates taken from the rows while they are written."""
    seen = Observation()
    rows = checkpointed(df.observe(seen, *[c.alias(name) for name, c in counts.items()]))
    return rows, seen.get
