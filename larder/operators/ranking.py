"""Global ranks of grouped counts without a single-partition window.

``rank() OVER (ORDER BY total DESC)`` over every group sends all groups to
one task. Ranks of counts only depend on how many groups hold each count,
so we rank the histogram of counts instead: with N input rows there are at
most about sqrt(2N) distinct counts (distinct counts c_1 < ... < c_D need
at least 0 + 1 + ... + (D - 1) rows), so the one-partition window runs over
a table that grows with the square root of the data. The ranked histogram
joins back on the count; adaptive execution turns that join into a
broadcast only when its runtime size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_rank(rows: DataFrame, groups: DataFrame, count_col: str, rank_col: str, descending: bool) -> DataFrame:
    """Join the ranks of ``count_col`` to ``rows``; ``groups`` has ``_groups`` rows for each count."""
    hist = groups.groupBy(count_col).agg(F.sum("_groups").alias("_groups"))
    order = F.col(count_col).desc() if descending else F.col(count_col).asc()
    better = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        count_col,
        (F.coalesce(F.sum("_groups").over(better), F.lit(0)) + 1).cast("bigint").alias(rank_col),
    )
    return rows.join(ranked, on=count_col, how="inner")


def rank_by_counts(df: DataFrame, ranks: dict[str, str], descending: bool = True) -> DataFrame:
    """Add a rank column for each count column: 1 + number of rows with a strictly better count.

    ``ranks`` maps count columns to rank columns. ``descending=True`` ranks the
    largest count first (ties share a rank, gaps follow), as SQL ``rank()`` does.
    All histograms come from one grouping that uses every count, so Spark computes
    the counts themselves once and reuses their exchange.
    """
    groups = df.groupBy(*ranks).agg(F.count(F.lit(1)).alias("_groups"))
    for count_col, rank_col in ranks.items():
        df = _with_rank(df, groups, count_col, rank_col, descending)
    return df


def rank_by_count(df: DataFrame, count_col: str, rank_col: str, descending: bool = True) -> DataFrame:
    """``rank_by_counts`` for one count."""
    return rank_by_counts(df, {count_col: rank_col}, descending)
