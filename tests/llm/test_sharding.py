"""Shards of made-up rows: keys of any size, repeated rows and no rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.sharding import assign_shards


@pytest.mark.parametrize("seed", range(3))
def test_keys_that_fit_stay_whole(spark, seed):
    draw = np.random.default_rng(seed)
    rows = [(int(k), int(draw.integers(1, 100))) for k in draw.integers(0, 4000, 12_000)]
    rows += [(5000, 40)] * 5000 + [(5001, 40)] * 900 + [(5002, 40)] * 1100  # a third of the size, and two near a share
    table = spark.createDataFrame(rows, "key long, size long").repartition(5)
    placed = assign_shards(table.withColumn("slot_before", F.lit(1)), F.col("key"), F.col("size"), 16).collect()
    assert Counter((r.key, r["size"]) for r in placed) == Counter(rows)
    sizes, keys, shards = Counter(), Counter(), {}
    for r in placed:
        sizes[r.shard] += r["size"]
        keys[r.key] += r["size"]
        shards.setdefault(r.key, set()).add(r.shard)
    mean = sum(sizes.values()) / 16
    assert all(len(shards[k]) == 1 for k, size in keys.items() if size <= mean)
    assert all(abs(sizes[k] - mean) < 0.03 * mean for k in range(16))


def test_no_rows_and_null_keys(spark):
    table = spark.createDataFrame([(None, None), (None, 3), (1, 2)], "key long, size long")
    assert assign_shards(table.where("false"), F.col("key"), F.col("size"), 4).count() == 0
    assert assign_shards(table, F.col("key"), F.col("size"), 4).count() == 3
