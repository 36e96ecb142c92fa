"""How many tasks rows are dealt out to.

The number of shuffle partitions that a session is set to stays the same however large a
table is, so that a task's part grows with the table. Steps that sort or group whole rows
deal them out by their number instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# About how many rows one task sorts or groups, while there are few tasks.
ROWS_PER_TASK = 50_000
# Up to so many tasks (spark.shuffle.sort.bypassMergeThreshold), rows are passed on as they are
# read. For more, each task that reads holds and sorts all its rows first.
UNSORTED_TASKS = 200
# Tasks get up to so many rows before there are more of them than that.
MOST_ROWS_PER_TASK = 1_000_000


def dealt_out(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` to tasks for about ``rows`` rows; equal values meet in one task."""
    parts = min(math.ceil(rows / ROWS_PER_TASK), max(UNSORTED_TASKS, math.ceil(rows / MOST_ROWS_PER_TASK)))
    return df.repartition(max(1, parts), *columns)
