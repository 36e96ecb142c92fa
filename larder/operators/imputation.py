"""Nearest-neighbour imputation of sparse numeric columns, exact and distributed.

For a row missing feature ``f``, the donors are the rows where ``f`` is
present. The distance to a donor is ``sqrt(m / p * sum((x - y)^2))`` over
the ``p`` of the ``m`` features present in both rows; donors sharing no
feature are ignored. The fill is the plain mean of ``f`` over the ``k``
nearest donors, ties broken by the smaller order key; a row with no
eligible donor gets the mean of ``f`` over all present values.

Exact search without comparing every receiver with every donor:

* **Classes.** A receiver's present features ``R`` and a donor's present
  features ``P`` fix the shared set ``S = R & P``. Within one ``(f, R, S)``
  class the distance is an ordinary Euclidean distance over ``S``, so each
  class is a plain search and the answer is the best ``k`` over the
  receiver's classes. Only the patterns of gaps that occur make classes.
* **Copies.** Donors of a class that agree on ``S`` are equally far from
  every receiver, so the ``k`` with the smallest order keys stand for all
  of them, and receivers that agree on ``S`` are searched for once.
* **Boxes.** The donors of a class are cut into cells, and each cell with
  more than ``LEAF_ROWS`` donors is cut again. A cell keeps the bounding box
  and number of its donors. A receiver goes down the levels together with
  the cells that may hold a neighbour: once cells with ``k`` donors lie
  wholly within some distance, every cell that begins beyond it is left
  out. Only the donors of the cells that remain are compared one by one.

Coordinates are counted in the smallest decimal unit that the data use, so
differences of values such as 0.7 and 0.6 are whole numbers and equal
distances tie exactly. Values with more than nine decimals, and squared
distances above 2^53 units, are compared in double precision. An infinite
value is farther from every finite one than those are from each other, and
at distance zero from itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import is_missing
from larder.operators.tasks import dealt_out
from larder.workspace import checkpointed

KEY, BLOCK, TARGET, VALUE = "_key", "_blk", "_f", "_val"
RMASK, SMASK = "_r", "_s"
CLASS = [BLOCK, TARGET, RMASK, SMASK]
PATH, PARENT, ROWS = "_path", "_parent", "_n"
PLACE = "_place"

# Cells with more donors than this (or than k) are cut again.
LEAF_ROWS = 32
# Levels with no more cells than this are sent to every task. Their few cells would
# otherwise bring all receivers of a class together; deeper levels spread them.
CELLS_SENT = 100_000
# About how many cells one cut makes.
CELLS_PER_CUT = 64
MAX_DECIMALS = 9
# Coordinates beyond this, infinite ones included, count as this far out:
# their squares still fit a double.
FARTHEST = 1e150


def _columns(prefix: str, m: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(m)]


def _sum(terms: Sequence[Column]) -> Column:
    return reduce(add, terms)


def _has(mask: str, i: int) -> Column:
    return F.col(mask).bitwiseAND(F.lit(1 << i)) != 0


def _features_table(df: DataFrame, features: Sequence[str], order_key: str, block_by: str | None) -> DataFrame:
    # Null blocks form one block of their own; the struct keeps the key non-null.
    if block_by:
        block = F.struct(
            F.col(block_by).isNull().alias("is_null"), F.coalesce(F.col(block_by).cast("string"), F.lit("")).alias("value")
        )
    else:
        block = F.lit(0)
    values = [F.when(~is_missing(c, df.schema[c].dataType), F.col(c).cast("double")) for c in features]
    return df.select(
        F.col(order_key).alias(KEY), block.alias(BLOCK), *[v.alias(f"_x{i}") for i, v in enumerate(values)]
    )


def _decimals(base: DataFrame, m: int) -> int | None:
    """The most decimals any value is written with; None if above ``MAX_DECIMALS``."""

    def written_with(x: Column) -> Column:
        fits = [F.when(F.rint(x * 10.0**d) / 10.0**d == x, F.lit(d)) for d in range(MAX_DECIMALS + 1)]
        return F.when(x.isNotNull(), F.coalesce(*fits, F.lit(MAX_DECIMALS + 1)))

    most = base.agg(*[F.max(written_with(F.col(x))).alias(x) for x in _columns("_x", m)]).first()
    found = max((d for d in most if d is not None), default=0)
    return found if found <= MAX_DECIMALS else None


def _per_target(base: DataFrame, m: int, present: bool, decimals: int | None) -> DataFrame:
    """One row per (row, target feature) where the target is present/missing.

    ``_v*`` are the coordinates and ``RMASK`` tells which are known; the
    others, and the target's own, which plays no part in distances, are 0.
    """
    xs = _columns("_x", m)
    wanted = [
        F.when(F.col(x).isNotNull() if present else F.col(x).isNull(), F.struct(F.lit(i).alias(TARGET), F.col(x).alias(VALUE)))
        for i, x in enumerate(xs)
    ]
    rows = base.select(KEY, BLOCK, *xs, F.explode(F.array_compact(F.array(*wanted))).alias("_t")).select("*", "_t.*")

    def coordinate(x: str) -> Column:
        units = F.col(x) if decimals is None else F.rint(F.col(x) * 10.0**decimals)
        return F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), units))

    known = [F.col(x).isNotNull() & (F.col(TARGET) != i) for i, x in enumerate(xs)]
    return rows.select(
        KEY,
        BLOCK,
        TARGET,
        VALUE,
        _sum([F.when(is_known, F.lit(1 << i)).otherwise(F.lit(0)) for i, is_known in enumerate(known)]).alias(RMASK),
        *[F.when(known[i], coordinate(x)).otherwise(F.lit(0.0)).alias(f"_v{i}") for i, x in enumerate(xs)],
    )


def _shared(m: int) -> list[Column]:
    """The coordinates in the class's shared set, the others 0."""
    return [F.when(_has(SMASK, i), F.col(f"_v{i}")).otherwise(F.lit(0.0)).alias(f"_x{i}") for i in range(m)]


def _class_donors(base: DataFrame, patterns: DataFrame, m: int, k: int, decimals: int | None) -> DataFrame:
    """The donors of every class that has receivers, at most ``k`` at one place.

    A row is a donor in many classes, and a task sorts all donors made of its rows. So
    rows are dealt out first, by the number of donors they make.
    """

    def placed(rows: DataFrame) -> DataFrame:
        donors = _per_target(rows, m, present=True, decimals=decimals).withColumnRenamed(RMASK, "_p")
        shared = F.col("_p").bitwiseAND(F.col(RMASK))
        met = donors.join(_sent_if_small(patterns), [BLOCK, TARGET]).withColumn(SMASK, shared)
        return met.where(F.col(SMASK) != 0).select(*CLASS, *_shared(m), KEY, VALUE)

    same_place = Window.partitionBy(*CLASS, *_columns("_x", m)).orderBy(KEY)
    spread = placed(dealt_out(base, placed(base).count(), KEY))
    return spread.withColumn("_copy", F.row_number().over(same_place)).where(F.col("_copy") <= k).drop("_copy")


def _cut(m: int) -> Column:
    """A donor's cell within its box: cubes, several to the box's longest side."""
    parts = F.greatest(F.lit(2.0), F.floor(F.pow(F.lit(float(CELLS_PER_CUT)), 1.0 / F.bit_count(SMASK)) + 1e-9))
    sides = [F.col(f"_hi{i}") - F.col(f"_lo{i}") for i in range(m)]
    longest = F.greatest(*sides) if m > 1 else sides[0]
    steps = [F.floor((F.col(f"_x{i}") - F.col(f"_lo{i}")) / longest * parts) for i in range(m)]
    return F.concat_ws(",", *[F.least(s, parts - 1).cast("int").cast("string") for s in steps])


def _boxes(donors: DataFrame, m: int, k: int) -> tuple[list[DataFrame], DataFrame]:
    """The cells of every level, and the donors with the last cell they lie in.

    A level holds the cells cut from those of the level before, and again
    the cells of that level which needed no cut.
    """
    full = max(k, LEAF_ROWS)
    extent = [f(f"_x{i}").alias(f"{name}{i}") for i in range(m) for f, name in ((F.min, "_lo"), (F.max, "_hi"))]
    cell = [*CLASS, PATH]
    inside = checkpointed(donors.withColumns({PARENT: F.lit(""), PATH: F.lit("")}))
    levels: list[DataFrame] = []
    settled: list[DataFrame] = []
    while True:
        cut = checkpointed(inside.groupBy(*cell, PARENT).agg(F.count(F.lit(1)).alias(ROWS), *extent))
        if levels:
            uncut = levels[-1].where(F.col(ROWS) <= full).withColumn(PARENT, F.col(PATH))
            levels.append(cut.unionByName(uncut))
        else:
            levels.append(cut)
        placed = inside.join(cut.drop(PARENT), cell)
        settled.append(placed.where(F.col(ROWS) <= full).select(*cell, *_columns("_x", m), KEY, VALUE))
        if cut.where(F.col(ROWS) > full).isEmpty():
            return levels, reduce(DataFrame.unionByName, settled)
        crowded = placed.where(F.col(ROWS) > full).withColumn(PARENT, F.col(PATH))
        crowded = crowded.withColumn(PATH, F.concat_ws("/", PARENT, _cut(m)))
        inside = checkpointed(crowded.select(*inside.columns))


def _is_small(cells: DataFrame) -> bool:
    return cells.limit(CELLS_SENT + 1).count() <= CELLS_SENT


def _sent_if_small(cells: DataFrame) -> DataFrame:
    return F.broadcast(cells) if _is_small(cells) else cells


def _met(cells: DataFrame, level: DataFrame) -> DataFrame:
    """The cells cut from ``cells``, all those of a place in one task."""
    parents, rows = cells.withColumnRenamed(PATH, PARENT), cells.count() * CELLS_PER_CUT
    if _is_small(level):
        return dealt_out(parents, rows, PLACE).join(F.broadcast(level), [*CLASS, PARENT])
    return dealt_out(dealt_out(parents, rows, *CLASS, PARENT).join(level, [*CLASS, PARENT]), rows, PLACE)


def _nearest(places: DataFrame, levels: Sequence[DataFrame], donors: DataFrame, m: int, k: int) -> DataFrame:
    """Per place searched from: its ``k`` nearest donors of the class, as an array.

    The cells that remain of a level are written down, so that no task holds
    the sorted cells of several levels.
    """
    xs = _columns("_x", m)
    place = [PLACE, *CLASS, *xs]
    near = _sum([F.pow(F.greatest(F.col(f"_lo{i}") - F.col(x), F.col(x) - F.col(f"_hi{i}"), F.lit(0.0)), 2) for i, x in enumerate(xs)])
    far = _sum([F.pow(F.greatest(F.col(f"_hi{i}") - F.col(x), F.col(x) - F.col(f"_lo{i}")), 2) for i, x in enumerate(xs)])
    by_far = Window.partitionBy(PLACE).orderBy("_far").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.min(F.when(F.col("_within") >= k, F.col("_far"))).over(Window.partitionBy(PLACE))
    cells = checkpointed(places.withColumns({PLACE: F.monotonically_increasing_id(), PATH: F.lit("")}))
    for level in levels:
        met = _met(cells, level).select(*place, PATH, ROWS, near.alias("_near"), far.alias("_far"))
        met = met.withColumn("_within", F.sum(ROWS).over(by_far)).withColumn("_reach", reach)
        cells = checkpointed(met.where(F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach"))).select(*place, PATH))
    theirs = donors.select(*CLASS, PATH, KEY, VALUE, *[F.col(x).alias(f"_d{i}") for i, x in enumerate(xs)])
    # lcm(1..m) / |S| is whole, so distances stay exact across classes
    weight = F.lit(float(math.lcm(*range(1, m + 1)))) / F.bit_count(SMASK)
    distance = _sum([F.pow(F.col(x) - F.col(f"_d{i}"), 2) for i, x in enumerate(xs)]) * weight
    rows = cells.count() * max(k, LEAF_ROWS)
    pairs = dealt_out(cells, rows, *CLASS, PATH).join(theirs, [*CLASS, PATH]).select(*place, distance.alias("_dist"), KEY, VALUE)
    best = Window.partitionBy(PLACE).orderBy("_dist", KEY)
    top = pairs.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
    return top.groupBy(*place).agg(F.collect_list(F.struct("_dist", KEY, VALUE)).alias("_found")).drop(PLACE)


def _filled_type(dtype: T.DataType) -> T.DataType:
    """Means of whole numbers need not be whole."""
    return T.DoubleType() if isinstance(dtype, T.IntegralType) else dtype


def impute_knn(
    df: DataFrame,
    features: Sequence[str],
    order_key: str,
    k: int = 10,
    block_by: str | None = None,
) -> DataFrame:
    """Fill missing values (null or NaN) of ``features`` from the ``k`` nearest rows.

    ``order_key`` must be unique; it breaks distance ties. With ``block_by``
    only rows with the same value there (null equals null) are donors. Other
    columns and present values are returned unchanged, except that features
    of an integer type become doubles.
    """
    features = list(features)
    if not features:
        return df
    m = len(features)
    vector = [BLOCK, TARGET, RMASK, *_columns("_v", m)]
    base = checkpointed(_features_table(df, features, order_key, block_by))
    decimals = _decimals(base, m)

    gaps = _per_target(base, m, present=False, decimals=decimals)
    receivers = gaps.select(*vector).distinct()
    patterns = checkpointed(gaps.select(BLOCK, TARGET, RMASK).distinct())
    donors = _class_donors(base, patterns, m, k, decimals)
    levels, placed = _boxes(donors, m, k)

    asked = receivers.join(_sent_if_small(levels[0].select(*CLASS)), [BLOCK, TARGET, RMASK]).select(*vector, SMASK, *_shared(m))
    place = [*CLASS, *_columns("_x", m)]
    found = _nearest(asked.select(*place).distinct(), levels, placed, m, k)
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("_found"))), 1, k)
    fills = asked.join(found, place).groupBy(*vector).agg(nearest.alias("_top"))
    total = F.aggregate("_top", F.lit(0.0), lambda acc, donor: acc + donor[VALUE])
    fills = fills.select(*vector, (total / F.size("_top")).alias("_fill"))

    per_row = gaps.select(KEY, *vector).join(fills, vector, "left")
    means = base.groupBy(BLOCK).agg(F.array(*[F.avg(x) for x in _columns("_x", m)]).alias("_means"))
    per_row = per_row.join(means, BLOCK).select(KEY, TARGET, F.coalesce("_fill", F.get("_means", F.col(TARGET))).alias("_fill"))
    wide = per_row.groupBy(KEY).agg(*[F.max(F.when(F.col(TARGET) == i, F.col("_fill"))).alias(f"_fill{i}") for i in range(m)])
    out = df.join(wide, df[order_key] == wide[KEY], "left")
    filled = {}
    for i, c in enumerate(features):
        dtype = df.schema[c].dataType
        value = F.when(is_missing(c, dtype), F.col(f"_fill{i}")).otherwise(F.col(c))
        filled[c] = value.cast(_filled_type(dtype))
    return out.withColumns(filled).select(*df.columns)
