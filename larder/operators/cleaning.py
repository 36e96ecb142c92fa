"""Cleaning an inventory export before it is loaded.

The cleaning order is fixed and matters:

1. a per-column null policy is decided from the raw null counts;
2. rows null in any ``drop`` column are removed;
3. ``impute`` text columns are filled with their mode, numeric ones by
   nearest-neighbour imputation, both learnt from the rows left by step 2;
4. exact repeats are removed, keeping the first row in file order;
5. date text is parsed (after de-duplication, so two spellings of one date
   survive as two rows);
6. headers are renamed to the table's lower-case names.

Only the null policy and the modes (one small record per column) are
collected to shape the plan; all row work stays in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import is_missing, parse_timestamp
from larder.operators.profiling import group_equal, value_counts
from larder.schema import canonical_name
from larder.workspace import checkpointed

DROP, IMPUTE, KEEP = "drop", "impute", "keep"


def null_policy(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.05, inclusive: bool = False
) -> DataFrame:
    """``(column_name, null_count, action)`` per column, from its null share.

    With N rows: ``drop`` when 0 < nulls < threshold * N, ``impute`` when
    nulls > threshold * N, otherwise ``keep`` (no nulls, or exactly at the
    threshold). ``inclusive=True`` moves the exact threshold into ``drop``.
    Shares are compared exactly, in decimal. NaN counts as null.
    """
    missing = [F.count_if(is_missing(c, df.schema[c].dataType)).alias(f"_v{i}") for i, c in enumerate(columns)]
    one_row = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    per_column = one_row.select(
        "_rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("null_count"))
                    for i, c in enumerate(columns)
                ]
            )
        ),
    )
    limit = F.col("_rows") * F.lit(Decimal(str(threshold)))
    nulls = F.col("null_count")
    below = (nulls <= limit) if inclusive else (nulls < limit)
    action = (
        F.when(nulls == 0, F.lit(KEEP))
        .when(below, F.lit(DROP))
        .when(nulls > limit, F.lit(IMPUTE))
        .otherwise(F.lit(KEEP))
    )
    return per_column.select("column_name", "null_count", action.alias("action"))


def columns_by_action(policy: Sequence[Row]) -> dict[str, list[str]]:
    """Column lists per action from the rows of a null policy."""
    out: dict[str, list[str]] = {DROP: [], IMPUTE: [], KEEP: []}
    for row in policy:
        out[row["action"]].append(row["column_name"])
    return out


def policy_columns(policy: DataFrame) -> dict[str, list[str]]:
    """Collect a null policy (one row per column) into column lists per action."""
    return columns_by_action(policy.collect())


def drop_sparse_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that are present (not null, not NaN) in every one of ``columns``."""
    if not columns:
        return df
    keep = None
    for c in columns:
        present = ~is_missing(c, df.schema[c].dataType)
        keep = present if keep is None else keep & present
    return df.where(keep)


def select_by_type(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """The members of ``columns`` of one kind, ``numeric`` or ``text``, in table order."""
    wanted = {"numeric": T.NumericType, "text": T.StringType}[kind]
    chosen = set(columns)
    return df.select(
        *[f.name for f in df.schema.fields if f.name in chosen and isinstance(f.dataType, wanted)]
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each text column.

    Repeats vote, nulls do not, ties go to the smallest value in code-point
    order. One record per column returns to the driver.
    """
    if not columns:
        return {}
    best = value_counts(df, columns).groupBy("column_name").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("value"))).alias("_top")
    )
    found = {r["column_name"]: r["_top"]["value"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each text column with that column's mode.

    A column with no values at all stays null.
    """
    modes = column_modes(df, columns)
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items() if v is not None}
    return df.withColumns(fills) if fills else df


def dedupe_rows(df: DataFrame, data_columns: Sequence[str], order_columns: Sequence[str]) -> DataFrame:
    """Keep, from each group of rows equal in ``data_columns``, the first in file order.

    Null equals null and text is compared exactly. The surviving row keeps
    its other columns (order key and lineage).
    """
    data = list(data_columns)
    rest = [c for c in df.columns if c not in data]
    carried = list(order_columns) + [c for c in rest if c not in order_columns]
    first = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    return group_equal(df, data, first).select(*data, "_first.*").select(*df.columns)


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse date text columns to zone-less timestamps; bad text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(c) for c in present}) if present else df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and map known header spellings.

    ``Catagory``/``Category`` become ``category``, ``Status_``/``Status``
    become ``status`` and ``warehouse_locations`` becomes
    ``warehouse_location``. Two inputs mapping to one name are an error.
    """
    renamed = [canonical_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, renamed):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both map to {new!r}")
        seen[new] = old
    return df.toDF(*renamed)


def clean(
    df: DataFrame,
    data_columns: Sequence[str],
    order_columns: Sequence[str],
    date_columns: Sequence[str] = (),
    threshold: float = 0.05,
    inclusive: bool = False,
    neighbours: int = 10,
    actions: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Run the whole cleaning sequence described in the module docstring.

    ``data_columns`` are compared for the policy and for duplicates;
    ``order_columns`` give file order (first row wins). Numeric ``impute``
    columns are filled by ``larder.operators.imputation.impute_knn`` using
    exactly those columns as features, for which the first order column has
    to be unique. ``actions`` is the null policy by column, if it is known already.
    """
    from larder.operators.imputation import impute_knn

    if actions is None:
        actions = policy_columns(null_policy(df, data_columns, threshold, inclusive))
    out = drop_sparse_nulls(df, actions[DROP])
    impute = actions[IMPUTE]
    text = [c for c in impute if isinstance(out.schema[c].dataType, T.StringType)]
    numeric = [c for c in impute if isinstance(out.schema[c].dataType, T.NumericType)]
    out = impute_mode(out, text)
    if numeric:
        # the rows are read twice from here on, the neighbours are searched for once
        out = checkpointed(impute_knn(out, numeric, order_key=order_columns[0], k=neighbours))
    out = dedupe_rows(out, data_columns, order_columns)
    out = parse_dates(out, date_columns)
    return normalize_columns(out)
