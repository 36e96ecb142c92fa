"""Reading inventory CSV text into typed-as-text records.

Input is a DataFrame of CSV lines, one row per physical line, with the
file each line belongs to and an order key within the file; ``lines_from_files``
builds it from CSV files with Spark's text reader. The first line of each
file (by order key) is its header. Every field is split, unquoted and
null-tested on the executors holding the lines, by Spark's own CSV parser.

Rules, as a pandas-style CSV read of the export would apply them:

* fields are split on commas outside double quotes; a quoted field loses
  its quotes and doubled quotes inside it become one;
* the header may start with a byte-order mark, and its names map to the
  canonical lower-case names (``Catagory``/``Category`` to ``category``,
  ``Status_``/``Status`` to ``status``, ``warehouse_locations`` to
  ``warehouse_location``); files may order their columns differently;
* empty fields and the usual missing-value tokens become null; any other
  white space is kept;
* blank lines are skipped; a record whose field count differs from its
  header's is malformed and set aside, never guessed at.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schema import HEADER_ALIASES, INVENTORY_COLUMNS, STOCK_COLUMNS, canonical_name

# Field texts read as missing values (the common CSV reader defaults).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BOM = "\ufeff"
MALFORMED = "_malformed"


def _fields(line: Column, width: int) -> Column:
    """The line read by Spark's CSV parser under a schema of ``width`` text columns.

    ``_malformed`` holds the line if it has more or fewer fields.
    """
    names = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{n} string" for n in [*names, MALFORMED])
    return F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED})


def _as_array(fields: str, width: int) -> Column:
    return F.array(*[F.col(f"{fields}.c{i}") for i in range(width)])


def to_value(text: Column) -> Column:
    """The text of a field, or null for an empty field or missing-value token."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def canonical_header(name: Column) -> Column:
    """Spark-side twin of ``larder.schema.canonical_name``."""
    lowered = F.lower(name)
    mapped = F.lit(None).cast("string")
    for spelling, canonical in HEADER_ALIASES.items():
        mapped = F.when(lowered == F.lit(spelling), F.lit(canonical)).otherwise(mapped)
    return F.coalesce(mapped, lowered)


def _header_lines(lines: DataFrame, file_col: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per file: where its header is (``_header``), and its ``line`` without a byte-order mark.

    Only order keys are aggregated, map-side first; the text is then fetched
    for the header lines alone.
    """
    place = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    first = lines.groupBy(file_col).agg(F.min(place).alias("_header"))
    found = lines.withColumn("_header", place).join(first, [file_col, "_header"], "left_semi")
    return found.select(file_col, "_header", F.regexp_replace("line", "^" + BOM, "").alias("line"))


def header_columns(
    lines: DataFrame, file_col: str = "file_name", order_cols: Sequence[str] = ("line_no",)
) -> tuple[str, ...]:
    """The canonical columns that the files have, in whatever order each lists them.

    Files may differ in spelling and order. Where some also name other columns,
    those named by most files are meant.
    The columns of the inventory table come first. Only distinct headers are collected.
    """
    known = (*INVENTORY_COLUMNS, *STOCK_COLUMNS)
    headers = _header_lines(lines, file_col, order_cols).groupBy("line").count().collect()
    votes: Counter[tuple[str, ...]] = Counter()
    for row in headers:
        names = {canonical_name(n) for n in next(csv.reader([row["line"]]), [])}
        votes[(*(c for c in known if c in names), *sorted(names - set(known)))] += row["count"]
    return min(votes, key=lambda columns: (-votes[columns], columns)) if votes else INVENTORY_COLUMNS


def _headers(lines: DataFrame, file_col: str, order_cols: Sequence[str], width: int) -> DataFrame:
    """One row per file: where its header is, and the canonical names in file order.

    A header of another width has null names.
    """
    found = _header_lines(lines, file_col, order_cols)
    parsed = found.select(file_col, "_header", _fields(F.col("line"), width).alias("_names"))
    names = F.transform(_as_array("_names", width), canonical_header)
    return parsed.select(file_col, "_header", F.when(F.col(f"_names.{MALFORMED}").isNull(), names).alias("_names"))


def _records(lines: DataFrame, file_col: str, order_cols: Sequence[str], width: int) -> DataFrame:
    """Every non-header, non-blank line with its file's header names and its fields."""
    place = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    joined = lines.join(_headers(lines, file_col, order_cols, width), file_col)
    body = joined.where((place != F.col("_header")) & (F.trim("line") != ""))
    return body.select(file_col, *order_cols, "line", "_names", _fields(F.col("line"), width).alias("_fields"))


def _well_formed() -> Column:
    return F.col("_names").isNotNull() & F.col(f"_fields.{MALFORMED}").isNull()


def parse_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    order_cols: Sequence[str] = ("line_no",),
    columns: Sequence[str] = INVENTORY_COLUMNS,
) -> DataFrame:
    """Records of the CSV lines: ``file_col``, ``order_cols`` and ``columns`` as text.

    ``lines`` needs ``file_col``, ``order_cols`` (unique within a file) and
    ``line``. Malformed records are left out; ``malformed_lines`` lists them.
    """
    recs = _records(lines, file_col, order_cols, len(columns)).where(_well_formed())
    by_name = F.map_from_arrays("_names", F.transform(_as_array("_fields", len(columns)), to_value))
    return recs.select(file_col, *order_cols, *[F.try_element_at(by_name, F.lit(c)).alias(c) for c in columns])


def malformed_lines(
    lines: DataFrame,
    file_col: str = "file_name",
    order_cols: Sequence[str] = ("line_no",),
    columns: Sequence[str] = INVENTORY_COLUMNS,
) -> DataFrame:
    """Records set aside: where they are, and their text."""
    recs = _records(lines, file_col, order_cols, len(columns)).where(~_well_formed())
    return recs.select(file_col, *order_cols, "line")


def lines_from_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """CSV files as ``(file_name, line_no, line)``, read with the text reader.

    ``line_no`` is a file-order key (block offset, then position within the
    split), not a count: it orders the lines of a file and its smallest
    value is the header. Large files still split across tasks.
    """
    text = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )
