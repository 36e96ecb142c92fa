"""Data-quality profiles of an export, computed before cleaning.

Every profile covers all of its columns in one Spark job: per-column
statistics are one aggregate over the table (reshaped into one row per
column with ``inline``), or one grouped aggregate over the table unpivoted
to ``(column_name, value)``. Neither launches one job per column, and all
grouped aggregates combine map-side before shuffling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import is_missing
from larder.operators.tasks import dealt_out


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _rows_per_column(df: DataFrame, fields: Sequence[tuple[str, Column]], agg_values) -> DataFrame:
    """One aggregate over ``df`` reshaped to one row per column."""
    aggs = [agg_values(name, expr).alias(f"_v{i}") for i, (name, expr) in enumerate(fields)]
    one_row = df.agg(*aggs)
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(f"_v{i}").alias("value"))
                    for i, (name, _) in enumerate(fields)
                ]
            )
        )
    )


def head(df: DataFrame, order_key: str = "row_no", n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order (a distributed top-n)."""
    return df.orderBy(F.col(order_key).asc()).limit(n)


def tail(df: DataFrame, order_key: str = "row_no", n: int = 5) -> DataFrame:
    """The last ``n`` rows, presented in file order."""
    return df.orderBy(F.col(order_key).desc()).limit(n).orderBy(F.col(order_key).asc())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count)`` for every column; NaN counts as null."""
    fields = [(c, is_missing(c, _dtype(df, c))) for c in columns]
    out = _rows_per_column(df, fields, lambda _, missing: F.count_if(missing))
    return out.select("column_name", F.col("value").cast("bigint").alias("null_count"))


def null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Names of the columns holding at least one null."""
    return null_counts(df, columns).where(F.col("null_count") > 0).select("column_name")


#: Rows are dealt into so many buckets by their values, to find values with very many copies.
BUCKETS = 10_000


def group_equal(df: DataFrame, columns: Sequence[str], *measures: Column) -> DataFrame:
    """``df`` grouped by ``columns`` (null equals null), for groups about as many as rows.

    Combining such rows where they are read saves nothing and holds all that a task reads in
    memory. So they are dealt out first, by their number, and a task groups a small part. Only values that
    may have over a hundredth of all rows are combined before, as they would meet in one task.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    sizes = [tuple(r) for r in df.groupBy(bucket).count().collect()]
    rows = sum(n for _, n in sizes)
    crowded = [b for b, n in sizes if 100 * n > rows]
    if not crowded:
        return dealt_out(df, rows, *columns).groupBy(*columns).agg(*measures)
    common = df.where(bucket.isin(crowded)).groupBy(*columns).agg(*measures)
    rest = dealt_out(df.where(~bucket.isin(crowded)), rows, *columns)
    return rest.groupBy(*columns).agg(*measures).unionByName(common)


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that repeat an earlier row over ``columns`` (null equals null).

    Only a row's count is wanted, so its text is compared by 128 bits of hashes, which
    are much shorter to pass on and to hold. Which cells are null is part of them.
    """
    text = text_columns(df.select(*columns))
    cells = [*[F.col(c).isNull() for c in text], *text]
    hashes = [F.xxhash64(F.lit(seed), *cells).alias(f"_text_{seed}") for seed in (1, 2)]
    short = df.select(*[c for c in columns if c not in text], *hashes)
    groups = group_equal(short, short.columns, F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Position, type and non-null count of each column, with the row count."""
    fields = [(c, is_missing(c, _dtype(df, c))) for c in df.columns]
    aggs = [F.count_if(~missing).alias(f"_v{i}") for i, (_, missing) in enumerate(fields)]
    one_row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(name).alias("column_name"),
                        F.lit(_dtype(df, name).simpleString()).alias("data_type"),
                        F.col(f"_v{i}").cast("bigint").alias("non_null"),
                        F.col("_rows").cast("bigint").alias("total_rows"),
                    )
                    for i, (name, _) in enumerate(fields)
                ]
            )
        )
    )


def _long_values(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)``, present values only."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(~is_missing(c, _dtype(df, c)), F.col(c).cast(value_type)).alias("value"),
                )
                for c in columns
            ]
        )
    )
    return df.select(cells.alias("_cell")).select("_cell.*").where(F.col("value").isNotNull())


#: A column with about this many different values or more isn't counted where its rows are read.
MANY_VALUES = 500_000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each present value occurs, as text: ``(column_name, value, _n)``.

    Counts of columns with few values are combined map-side. Item codes and the like have
    about as many values as rows, so these are dealt out by their number as equal rows are.
    """
    found = df.agg(*[F.approx_count_distinct(c).alias(f"_v{i}") for i, c in enumerate(columns)]).first()
    many = [c for c, n in zip(columns, found) if n >= MANY_VALUES]
    few = [c for c in columns if c not in many]
    n = F.count(F.lit(1)).alias("_n")
    counts = [_long_values(df, few, "string").groupBy("column_name", "value").agg(n)] if few else []
    for c in many:
        values = _long_values(df, [c], "string").select("value")
        counts.append(group_equal(values, ["value"], n).select(F.lit(c).alias("column_name"), "value", "_n"))
    return reduce(DataFrame.unionByName, counts)


def _column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")


def profile_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, commonest value, its count.

    Ties for the commonest value go to the smallest value in code-point
    order. The commonest value needs a count per ``(column, value)``; the
    distinct count is the number of those groups, so it is exact at no extra cost.
    """
    freq = value_counts(df, columns)
    top = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("value")))
    per_column = freq.groupBy("column_name").agg(
        F.sum("_n").alias("non_null"),
        F.count(F.lit(1)).alias("n_unique"),
        top.alias("_top"),
    )
    return (
        _column_names(df, columns)
        .join(per_column, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
            F.col("_top.value").alias("top"),
            F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("freq"),
        )
    )


def _moments(cells: DataFrame) -> DataFrame:
    return cells.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


QUARTILES = (0.25, 0.5, 0.75)
#: A value this near to a fence lies on it.
FENCE_WIDTH = 0.000001


#: Shares of the rows at which a bracket may be cut.
CUTS = tuple(k / 1000 for k in range(1001))


@dataclass
class _Bracket:
    """The values among which one rank of a column lies."""

    rank: int
    below: int
    count: int
    low: float
    high: float
    cuts: list[float]

    def middle(self) -> tuple[float, float]:
        """Two values between which the rank probably lies; never the whole bracket."""
        at = int((self.rank - self.below) / max(1, self.count - 1) * (len(CUTS) - 1))
        left, right = self.cuts[max(0, at - 1)], self.cuts[min(at + 2, len(CUTS) - 1)]
        if left <= self.low and right >= self.high:
            return (self.low, self.cuts[at]) if self.cuts[at] < self.high else (self.high, self.high)
        return left, right

    def narrowed(self, parts: dict[int, Row]) -> _Bracket:
        """The part (below, in or above the middle) that holds the rank."""
        below = self.below
        for side in sorted(parts):
            part = parts[side]
            if self.rank < below + part["n"]:
                return _Bracket(self.rank, below, part["n"], part["low"], part["high"], part["cuts"])
            below += part["n"]
        raise AssertionError("the rank lies beyond the bracket")


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    """Exact quartiles, linearly interpolated, of every column with a present value.

    Each wanted rank lies in a bracket of values. A quantile sketch proposes a
    narrow middle, and one aggregate counts exactly what lies below, in and above
    it; the part that holds the rank is the next bracket, until it has one value.
    A sketch that misses costs another pass, not the result. Values never meet in one task,
    and a pass returns three short rows per rank to the driver.
    """
    cells = _long_values(df, columns, "double")
    value = F.col("value")
    measures = [
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.percentile_approx(value, list(CUTS), 10_000).alias("cuts"),
    ]
    whole = {r["column_name"]: r for r in cells.groupBy("column_name").agg(*measures).collect()}
    brackets = {}
    for column, r in whole.items():
        for q in QUARTILES:
            for rank in {math.floor(q * (r["n"] - 1)), math.ceil(q * (r["n"] - 1))}:
                brackets[column, rank] = _Bracket(rank, 0, r["n"], r["low"], r["high"], r["cuts"])
    while wide := {k: b for k, b in brackets.items() if b.low < b.high}:
        rows = [(column, rank, b.low, b.high, *b.middle()) for (column, rank), b in wide.items()]
        places = df.sparkSession.createDataFrame(rows, "column_name string, rank long, _low double, _high double, _left double, _right double")
        met = cells.join(F.broadcast(places), "column_name").where(value.between(F.col("_low"), F.col("_high")))
        side = F.when(value < F.col("_left"), -1).when(value > F.col("_right"), 1).otherwise(0).alias("side")
        parts: dict = {k: {} for k in wide}
        for r in met.groupBy("column_name", "rank", side).agg(*measures).collect():
            parts[r["column_name"], r["rank"]][r["side"]] = r
        brackets |= {k: b.narrowed(parts[k]) for k, b in wide.items()}

    def at(column: str, q: float) -> float:
        place = q * (whole[column]["n"] - 1)
        lower, upper = (brackets[column, f(place)].low for f in (math.floor, math.ceil))
        return lower + (upper - lower) * (place - math.floor(place))

    return {column: tuple(at(column, q) for q in QUARTILES) for column in whole}


def _exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    found = [(c, *values) for c, values in exact_quartiles(df, columns).items()]
    return df.sparkSession.createDataFrame(found, "column_name string, p25 double, p50 double, p75 double")


def measure_outliers(df: DataFrame, columns: Sequence[str], order_key: str) -> DataFrame:
    """Values that lie far outside the middle half of their column.

    The fences are one and a half times the distance between the quartiles below
    the first and above the third. Columns: ``order_key``, ``column_name``,
    ``value``, ``low_fence``, ``high_fence``. Missing values are no outliers.
    """
    fences = {c: (p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25)) for c, (p25, _, p75) in exact_quartiles(df, columns).items()}
    cells = []
    for c, (low, high) in fences.items():
        value = F.col(c).cast("double")
        outside = ~is_missing(c, _dtype(df, c)) & ((value < F.lit(low - FENCE_WIDTH)) | (value > F.lit(high + FENCE_WIDTH)))
        named = {"column_name": F.lit(c), "value": value, "low_fence": F.lit(low), "high_fence": F.lit(high)}
        cells.append(F.when(outside, F.struct(*[v.alias(k) for k, v in named.items()])))
    if not cells:
        cells = [F.lit(None).cast("struct<column_name:string,value:double,low_fence:double,high_fence:double>")]
    return df.select(order_key, F.explode(F.array_compact(F.array(*cells))).alias("_o")).select(order_key, "_o.*")


def _approx_quartiles(cells: DataFrame, accuracy: int) -> DataFrame:
    """Quartiles from Spark's bounded-memory quantile sketch.

    The rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return cells.groupBy("column_name").agg(q.alias("_q")).select(
        "column_name",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def profile_numeric(
    df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, extremes, quartiles.

    NaN counts as missing. A column without present values reports zero
    and null statistics.
    """
    cells = _long_values(df, columns, "double")
    quartiles = _approx_quartiles(cells, accuracy) if approx else _exact_quartiles(df, columns)
    stats = _moments(cells).join(quartiles, "column_name")
    return (
        _column_names(df, columns)
        .join(stats, "column_name", "left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def quality_report(
    raw: DataFrame,
    measures: DataFrame | None = None,
    order_key: str = "row_no",
    lineage: Sequence[str] = ("row_no", "file_name", "exported_at"),
) -> DataFrame:
    """The whole pre-cleaning report as one long table of findings.

    Columns ``(section, item, metric, value)``, all text: head and tail
    rows as JSON, the text profile of the raw export, the numeric profile
    of ``measures`` (numeric columns other than the order key), the
    columns holding nulls, null counts and the duplicate count.
    """
    data = [c for c in raw.columns if c not in lineage]

    def long(df: DataFrame, section: str, item: str, metrics: Sequence[str]) -> DataFrame:
        stacked = F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]
            )
        )
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), stacked.alias("_m")).select(
            "section", "item", "_m.metric", "_m.value"
        )

    def rows_as_json(df: DataFrame, section: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(order_key).cast("string").alias("item"),
            F.lit("row").alias("metric"),
            F.to_json(F.struct(*df.columns)).alias("value"),
        )

    parts = [
        rows_as_json(head(raw, order_key), "head"),
        rows_as_json(tail(raw, order_key), "tail"),
        long(profile_strings(raw, data), "text_profile", "column_name", ["non_null", "n_unique", "top", "freq"]),
        long(null_columns(raw, data).withColumn("has_nulls", F.lit(True)), "null_columns", "column_name", ["has_nulls"]),
        long(null_counts(raw, data), "null_counts", "column_name", ["null_count"]),
        long(duplicate_count(raw, data).withColumn("item", F.lit("all rows")), "duplicates", "item", ["duplicate_rows"]),
    ]
    if measures is not None:
        numeric = numeric_columns(measures, exclude=[order_key])
        parts.append(
            long(
                profile_numeric(measures, numeric),
                "numeric_profile",
                "column_name",
                ["non_null", "mean", "std", "min", "p25", "p50", "p75", "max"],
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
