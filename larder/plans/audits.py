"""Audits of names, spellings and files, to settle before the reports are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import is_number, parse_timestamp, pct
from larder.operators.components import linked_groups
from larder.plans.reports import BACKORDERED, supplier_backorder_rate
from larder.schema import MAX_LENGTHS, RAW_DATA_COLUMNS, RAW_DATE_COLUMNS, RAW_ORDER_KEY, canonical_name
from larder.workspace import checkpointed

#: White space of any script; Java's and DuckDB's expressions agree on it.
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
CANONICAL_STATUSES = ("Active", "Backordered", "Discontinued")
HIGH_RATE, LOW_RATE = 50, 16.67


def supplier_identity_conflicts(inv: DataFrame) -> DataFrame:
    """Supplier ids with several names and names with several ids, a row per pair.

    Tells which of the two the supplier reports can safely group by.
    """
    pairs = inv.groupBy("supplier_id", "supplier_name").agg(F.count("*").alias("total"))

    def conflicts(kind: str, key: str, other: str) -> DataFrame:
        counted = pairs.withColumn("_n", F.count(other).over(Window.partitionBy(key)))
        return counted.where("_n > 1").select(F.lit(kind).alias("conflict"), "supplier_id", "supplier_name", "total")

    return conflicts("id_with_names", "supplier_id", "supplier_name").union(
        conflicts("name_with_ids", "supplier_name", "supplier_id")
    )


def folded(value: Column) -> Column:
    """The same for all values that differ only by case or white space."""
    return F.lower(F.regexp_replace(value, WHITE_SPACE, ""))


def status_spelling_audit(inv: DataFrame) -> DataFrame:
    """Statuses and categories that differ from the canonical value only by case or white space."""

    def counts(column: str) -> DataFrame:
        known = inv.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("total"))
        return known.withColumn("_folded", folded(F.col("value")))

    known = F.create_map(*[x for s in CANONICAL_STATUSES for x in (F.lit(s.lower()), F.lit(s))])
    statuses = counts("status").withColumn("canonical_value", known[F.col("_folded")])
    categories = counts("category")
    usual = categories.groupBy("_folded").agg(F.min(F.struct(-F.col("total"), "value"))["value"].alias("canonical_value"))
    found = [
        rows.where("value <> canonical_value").select(F.lit(column).alias("column_name"), "value", "canonical_value", "total")
        for column, rows in (("status", statuses), ("category", categories.join(usual, "_folded")))
    ]
    return found[0].union(found[1])


def late_export_files(rows: DataFrame, source: str, parts: int = 1000) -> DataFrame:
    """Files written earlier than a file received before them.

    The latest time so far is first worked out over ``parts`` stretches of the
    order of receipt and then within each, so no task sees all files.
    """
    files = rows.groupBy("file_name").agg(
        F.min("row_no").alias("_first"), F.min("exported_at").alias("exported_at"), F.count("*").alias("total")
    )
    span = F.greatest(F.lit(1), (rows.agg(F.max("row_no")).first()[0] or 0) / F.lit(parts))
    files = files.withColumn("_part", F.floor(F.col("_first") / span))
    order = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = files.groupBy("_part").agg(F.max("exported_at").alias("_latest"))  # at most ``parts`` rows, give or take one
    before = before.select("_part", F.max("_latest").over(order).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    dated = files.join(before, "_part").withColumn(
        "latest_before", F.greatest("_before", F.max("exported_at").over(within))
    )
    return dated.where("latest_before > exported_at").select(
        F.lit(source).alias("source"), "file_name", "exported_at", "latest_before", "total"
    )


def supplier_replacements(inv: DataFrame, k: int = 3) -> DataFrame:
    """For suppliers that are often out of stock, reliable ones for each category they serve.

    A category's candidates are ranked by their active rows there; ties are
    all kept. A category without candidates is listed with nulls.
    """
    rates = supplier_backorder_rate(inv).select("supplier_name", "backorder_pct")
    active = F.count_if(F.col("status") == "Active").alias("candidate_active")
    served = inv.groupBy("category", "supplier_name").agg(active).join(rates, "supplier_name")
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("candidate_active"))).cast("long")
    candidates = served.where((F.col("backorder_pct") < LOW_RATE) & (F.col("candidate_active") > 0)).select(
        "category",
        F.col("supplier_name").alias("candidate_name"),
        F.col("backorder_pct").alias("candidate_pct"),
        "candidate_active",
        rank.alias("candidate_rank"),
    )
    wanting = served.where(F.col("backorder_pct") > HIGH_RATE).select("supplier_name", "backorder_pct", "category")
    return wanting.join(candidates.where(F.col("candidate_rank") <= k), "category", "left").select(
        "supplier_name", "backorder_pct", "category", "candidate_name", "candidate_pct", "candidate_active", "candidate_rank"
    )


def column_type_audit(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """What the values of each text column look like, over all files in one pass.

    Columns: ``column_name``; ``non_null``; ``numbers`` and ``dates``, the values that are one;
    ``inferred_type``, ``number`` if every value is a number and otherwise ``text``,
    since one stray text makes a column text.
    """
    evidence = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("non_null"),
            F.count_if(is_number(c)).alias("numbers"),
            F.count_if(parse_timestamp(c).isNotNull()).alias("dates"),
        )
        for c in columns
    ]
    found = records.agg(*[e.alias(f"_{i}") for i, e in enumerate(evidence)])
    found = found.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(columns))])))
    inferred = F.when(F.col("numbers") == F.col("non_null"), "number").otherwise("text")
    return found.withColumn("inferred_type", inferred)


def supplier_master(inv: DataFrame) -> DataFrame:
    """One master record for the ids and names that mean the same supplier.

    Ids belong together if they differ only by case or white space, or stand
    beside the same name; names likewise; and so on through any number of rows. A
    row per stored pair of id and name gives its ``total`` rows and the supplier's
    ``master_id`` (the smallest), ``master_name`` (the most usual), ``master_total`` and
    ``master_backorder_pct``. Blank ids and names mean nobody; rows with neither are one supplier.
    """
    pairs = inv.groupBy("supplier_id", "supplier_name").agg(
        F.count("*").alias("total"), F.count_if(F.col("status") == BACKORDERED).alias("backordered")
    )
    nodes = {c: F.when(folded(F.col(c)) != "", F.concat(F.lit(f"{c}:"), folded(F.col(c)))) for c in ("supplier_id", "supplier_name")}
    pairs = checkpointed(pairs.withColumns({"id_node": nodes["supplier_id"], "name_node": nodes["supplier_name"]}))
    groups = linked_groups(pairs.select("id_node", "name_node"))
    own = F.coalesce("id_node", "name_node", F.lit(""))
    placed = pairs.withColumn("node", own).join(groups, "node", "left").withColumn("supplier", F.coalesce("root", "node"))
    names = placed.where(F.col("name_node").isNotNull()).groupBy("supplier", "supplier_name").agg(F.sum("total").alias("rows"))
    usual = names.groupBy("supplier").agg(F.min(F.struct(-F.col("rows"), "supplier_name"))["supplier_name"].alias("master_name"))
    masters = placed.groupBy("supplier").agg(
        F.min(F.when(F.col("id_node").isNotNull(), F.col("supplier_id"))).alias("master_id"),
        F.sum("total").alias("master_total"),
        F.sum("backordered").alias("master_backordered"),
    )
    found = placed.join(masters, "supplier").join(usual, "supplier", "left")
    rate = pct("master_backordered", "master_total").alias("master_backorder_pct")
    return found.select("supplier_id", "supplier_name", "total", "master_id", "master_name", "master_total", rate)


def export_quality_trend(raw: DataFrame) -> DataFrame:
    """Data problems of each export file, per column, in the order in which files were received.

    Columns: ``file_name``; ``received``, the file's place; ``column_name``; ``total`` rows;
    ``nulls``; ``misfits``, values that can't be loaded (dates that are none, text over its
    limit); ``new_values``, distinct values that no earlier file has in that column.
    """
    def misfit(c: str) -> Column:
        if c in RAW_DATE_COLUMNS:
            return F.col(c).isNotNull() & parse_timestamp(c).isNull()
        return F.char_length(F.rtrim(c)) > MAX_LENGTHS[canonical_name(c)]

    counts = [F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(misfit(c)).alias("misfits")) for c in RAW_DATA_COLUMNS]
    files = raw.groupBy("file_name").agg(
        F.min(RAW_ORDER_KEY).alias("_first"), F.count("*").alias("total"), *[c.alias(f"_{i}") for i, c in enumerate(counts)]
    )
    received = F.row_number().over(Window.orderBy("_first")).cast("bigint").alias("received")  # a row per file
    files = checkpointed(files.select("*", received))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}.nulls"), F.col(f"_{i}.misfits")) for i, c in enumerate(RAW_DATA_COLUMNS)]))
    per_column = files.select("file_name", "received", "total", cells)
    values = raw.select("file_name", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_DATA_COLUMNS])))
    values = values.where(F.col("value").isNotNull()).distinct().join(files.select("file_name", "received"), "file_name")
    firsts = values.groupBy("column_name", "value").agg(F.min("received").alias("received"))
    new = firsts.groupBy("column_name", "received").agg(F.count("*").alias("new_values"))
    found = per_column.join(new, ["column_name", "received"], "left")
    return found.select("file_name", "received", "column_name", "total", "nulls", "misfits", F.coalesce("new_values", F.lit(0)).alias("new_values"))
