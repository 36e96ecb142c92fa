"""Shards of near equal size from sampled splitters.

Rows are put in order of a key. A sample in which large rows are likelier
gives the borders of many small ranges of about one size. The ranges are then
measured exactly, and those that turn out too full are divided again, by the
same means. Then the ranges are dealt out, the largest first, each to the shard
that has least so far.

Rows with equal keys stay in one range, and so in one shard, unless they alone
are more than a shard's share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from larder.llm.work_tables import stored

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 12


def _places(keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Key and tie as 16 bytes that sort like the pair."""
    both = np.empty((len(keys), 2), ">u8")
    both[:, 0] = keys.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    both[:, 1] = ties.astype(np.uint64)
    return both.view("S16").reshape(-1)


def _with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("__key").to_numpy(), batch.column("__tie").to_numpy())
            found = np.searchsorted(splitters, at, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "__range"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("__range", IntegerType())]))


def _divisible(rows: DataFrame, keys: np.ndarray, share: float) -> np.ndarray:
    """Those of a few keys whose rows together are larger than ``share``."""
    if not len(keys):
        return keys
    sizes = rows.where(F.col("__key").isin(keys.tolist())).groupBy("__key").agg(F.sum("__size").alias("size"))
    return np.array([r["__key"] for r in sizes.where(F.col("size") > share).collect()], np.int64)


def _splitters(rows: DataFrame, total: int, ranges: int, share: float) -> np.ndarray:
    """Borders between about ``ranges`` parts of one size, from a size-weighted sample.

    Only a key that is larger than ``share`` is divided.
    """
    samples = ranges * SAMPLES_PER_RANGE
    chance = F.col("__size") * float(samples) / float(max(1, total))
    drawn = F.pmod(F.xxhash64("__tie", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40) < chance
    found = rows.where(drawn).select("__key", "__tie", F.greatest(chance, F.lit(1.0)).alias("weight")).toArrow()
    keys, ties, weight = (found.column(c).to_numpy() for c in ("__key", "__tie", "weight"))
    if not len(keys):
        return np.zeros(0, "S16")
    order = np.lexsort((ties, keys))
    keys, ties, filled = keys[order], ties[order], np.cumsum(weight[order])
    cuts = np.unique(np.searchsorted(filled, filled[-1] * np.arange(1, ranges) / ranges))
    found, times = np.unique(keys[cuts], return_counts=True)
    # the sample shows which keys may be that large: no more than a few for each shard
    large = _divisible(rows, found[times * total / ranges > share / 2], share)
    return np.unique(_places(keys[cuts], np.where(np.isin(keys[cuts], large), ties[cuts], 0)))


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot``, a row's place in its shard from 0.

    ``key`` is an integer that orders the rows; a null counts as 0. ``size`` is
    what the shards shall have near equal amounts of. Every row gets a place,
    repeated rows too. With fewer rows than shards, some shards stay empty.
    """
    columns = rows.columns
    base = rows.select(
        "*",
        F.coalesce(key.cast("long"), F.lit(0)).alias("__key"),
        F.monotonically_increasing_id().alias("__tie"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("__size"),
    )
    base = stored(base, "shard-rows")  # fixes the ties
    total = base.agg(F.sum("__size")).first()[0] or 0
    wanted = shards * RANGES_PER_SHARD
    splitters = _splitters(base.select("__key", "__tie", "__size"), total, wanted, total / shards)
    while True:
        ranged = _with_range(base, splitters)
        sums = ranged.groupBy("__range").agg(F.sum("__size"), F.count("*")).collect()  # a row per range
        full = [r[0] for r in sums if r[1] > 2 * total / wanted and r[2] > 1]
        if not full:
            break
        within = ranged.where(F.col("__range").isin(full)).select("__key", "__tie", "__size")
        inside = sum(r[1] for r in sums if r[0] in set(full))
        more = np.union1d(splitters, _splitters(within, inside, 1 + 2 * int(inside * wanted / total), total / shards))
        if len(more) == len(splitters):
            break
        splitters = more
    ranged = _with_range(base, splitters)
    sums = ranged.groupBy("__range").agg(F.sum("__size").alias("size"), F.count("*").alias("rows")).collect()
    filled, places, counts = [(0, 0, k) for k in range(shards)], [], [0] * shards
    for number, amount, n_rows in sorted(sums, key=lambda r: (-r["size"], r["__range"])):
        size, held, shard = heapq.heappop(filled)
        places.append((number, shard, counts[shard]))
        counts[shard] += n_rows
        heapq.heappush(filled, (size + amount, held + n_rows, shard))
    spark = rows.sparkSession
    ranges = spark.createDataFrame(places, "__range int, shard int, __before long")
    order = F.row_number().over(Window.partitionBy("__range").orderBy("__key", "__tie")) - 1
    # the table of ranges has a few rows for each shard
    return (
        ranged.withColumn("__row", order)
        .join(F.broadcast(ranges), "__range")
        .select(*columns, "shard", (F.col("__before") + F.col("__row")).alias("slot"))
    )
