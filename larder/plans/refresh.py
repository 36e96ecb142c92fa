"""The scheduled refresh: read an export, profile, clean, validate, publish.

``refresh`` is the whole job for one export. It profiles nulls and
duplicates before cleaning, cleans in the fixed order of
``larder.operators.cleaning``, and validates every cleaned row against the
table contract before the target changes. With ``on_violation="fail"`` any
breaking row fails the run and the target keeps its earlier rows; with
``"quarantine"`` passing rows replace the target and breaking rows go, with
their key and the rules they break, to a quarantine table.

The cleaned rows are written once to a work table (under the cluster's
``spark.checkpoint.dir``) so validation, the target write and the
quarantine write read the same materialised rows instead of repeating the
de-duplication shuffle, and so a lost executor does not replay the whole
lineage. A new load becomes visible by one switch: a run stopped at any point
leaves the earlier load in place and a rerun needs no cleanup.

``run_scheduled`` adds what a scheduler provided: one active run per
target and one retry after a pause.
"""

from __future__ import annotations

import json
import sys
import threading
import time
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.columns import to_number
from larder.operators.cleaning import DROP, clean, columns_by_action, null_policy, policy_columns
from larder.operators.contract import broken_rules
from larder.operators.profiling import duplicate_count
from larder.plans.views import publish_lasting_views
from larder.schema import (
    DATE_COLUMNS,
    FIGURE_COLUMNS,
    INVENTORY_COLUMNS,
    INVENTORY_SCHEMA,
    RAW_DATA_COLUMNS,
    RAW_DATE_COLUMNS,
    RAW_ORDER_KEY,
)
from larder.sources import csv_text, snapshots
from larder.sources.fs import ClusterFs
from larder.sources.sinks import ContractViolation
from larder.workspace import checkpointed, checkpointed_with_counts

FAIL, QUARANTINE = "fail", "quarantine"


@dataclass
class RefreshResult:
    loaded: int
    quarantined: int


def quarantine_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        list(key_fields)
        + [T.StructField("column_name", T.StringType(), False), T.StructField("rule", T.StringType(), False)]
    )


def report_quality(raw: DataFrame, data_columns: Sequence[str], log) -> dict[str, list[str]]:
    """Log null counts and the number of repeated rows before cleaning; return the null policy.

    The policy comes from the same null counts, so cleaning need not count again.
    """
    policy = null_policy(raw, data_columns).collect()
    repeated = duplicate_count(raw, data_columns).first()["duplicate_rows"]
    report = {"null_counts": {r["column_name"]: r["null_count"] for r in policy}, "duplicate_rows": repeated}
    log(f"export quality: {json.dumps(report, sort_keys=True)}")
    return columns_by_action(policy)


def clean_export(raw: DataFrame, actions: dict[str, list[str]] | None = None) -> DataFrame:
    """Clean a raw export: ``row_no`` plus the ten canonical columns."""
    rows = raw.select(RAW_ORDER_KEY, *RAW_DATA_COLUMNS)
    cleaned = clean(rows, RAW_DATA_COLUMNS, [RAW_ORDER_KEY], RAW_DATE_COLUMNS, actions=actions)
    return cleaned.select(RAW_ORDER_KEY, *INVENTORY_COLUMNS)


def publish_checked(
    cleaned: DataFrame,
    key_columns: Sequence[str],
    target: str,
    quarantine: str | None = None,
    on_violation: str = FAIL,
    schema: T.StructType = INVENTORY_SCHEMA,
) -> RefreshResult:
    """Validate cleaned rows, then replace the target (and quarantine) contents.

    The ten inventory columns have to meet the table contract; ``schema`` may
    hold more columns, which may be null.
    """
    if on_violation == QUARANTINE and quarantine is None:
        raise ValueError("name a quarantine table, or rows that break the contract would be lost")
    spark = cleaned.sparkSession
    ok = F.size("_broken") == 0
    staged, counts = checkpointed_with_counts(
        cleaned.withColumn("_broken", broken_rules()), good=F.count_if(ok), bad=F.count_if(~ok)
    )
    if counts["bad"] and on_violation == FAIL:
        rules = staged.select(F.explode("_broken").alias("b")).groupBy("b.column_name", "b.rule").count()
        raise ContractViolation({(r["column_name"], r["rule"]): r["count"] for r in rules.collect()})
    load = snapshots.write_load(staged.where(ok), target, schema)
    if quarantine is not None:
        bad_rows = staged.where(~ok).select(*key_columns, F.explode("_broken").alias("b"))
        bad_rows = bad_rows.select(*key_columns, "b.column_name", "b.rule")
        snapshots.replace(bad_rows, quarantine, quarantine_schema([staged.schema[k] for k in key_columns]))
    snapshots.publish(spark, target, load)
    return RefreshResult(loaded=counts["good"], quarantined=counts["bad"])


def refresh(
    raw: DataFrame,
    target: str,
    quarantine: str | None = None,
    on_violation: str = FAIL,
    log=print,
) -> RefreshResult:
    """The whole refresh of ``target`` from one raw export."""
    cleaned = clean_export(raw, report_quality(raw, RAW_DATA_COLUMNS, log))
    log(f"cleaned schema: {cleaned.schema.simpleString()}")
    result = publish_checked(cleaned, [RAW_ORDER_KEY], target, quarantine, on_violation)
    log(f"loaded {result.loaded} rows, quarantined {result.quarantined}")
    return result


def keep_malformed(lines: DataFrame, columns: Sequence[str], table: str, log=print) -> int:
    """Replace the contents of ``table`` with the malformed CSV records, and count them."""
    bad = csv_text.malformed_lines(lines, columns=columns)
    snapshots.replace(bad, table, bad.schema)
    count = snapshots.read(lines.sparkSession, table).count()
    log(f"malformed CSV records kept in {table}: {count}")
    return count


def refresh_from_csv(
    lines: DataFrame,
    malformed: str,
    target: str,
    quarantine: str | None = None,
    on_violation: str = FAIL,
    log=print,
) -> RefreshResult:
    """The refresh fed by CSV files given as lines ``(file_name, line_no, line)``.

    The files' headers tell which columns there are: those of the inventory
    table, and stock figures beside them in some exports. All are cleaned
    together and loaded. Text among the figures that isn't a number counts as
    missing. Malformed records replace the contents of the table ``malformed``,
    so that they can be mended and sent again. File order is ``(file_name, line_no)``.
    """
    columns = csv_text.header_columns(lines)
    keep_malformed(lines, columns, malformed, log)
    records, order = csv_text.parse_lines(lines, columns=columns), ["file_name", "line_no"]
    figures = [c for c in columns if c in FIGURE_COLUMNS]
    if figures:  # neighbours that are equally near are taken by one number that follows file order
        records = records.withColumns({c: to_number(c) for c in figures})
        records = records.orderBy(*order).withColumn("file_order", F.monotonically_increasing_id())
        order = ["file_order", *order]
    records = checkpointed(records)
    actions = report_quality(records, columns, log)
    cleaned = clean(records, columns, order, DATE_COLUMNS, actions=actions)
    log(f"cleaned schema: {cleaned.schema.simpleString()}")
    others = [T.StructField(c, cleaned.schema[c].dataType, True) for c in columns if c not in INVENTORY_COLUMNS]
    schema = T.StructType([*INVENTORY_SCHEMA.fields, *others])
    result = publish_checked(cleaned, ["file_name", "line_no"], target, quarantine, on_violation, schema)
    log(f"loaded {result.loaded} rows, quarantined {result.quarantined}")
    return result


def reconcile(raw: DataFrame) -> DataFrame:
    """What became of the rows of each export file in a refresh.

    Columns: ``file_name``; ``rows_read``; ``rows_dropped``, for a gap in a column with
    few; ``rows_repeated``, because an equal row with a smaller key stays;
    ``rows_quarantined``, for breaking the table contract; ``rows_loaded``. The last four
    sum to the first. Policy, modes and repeats are judged over all files together.
    """
    actions = policy_columns(null_policy(raw, RAW_DATA_COLUMNS))
    kept = F.lit(True)
    for c in actions[DROP]:
        kept &= F.col(c).isNotNull()
    file = raw.select(RAW_ORDER_KEY, F.col("file_name").alias("source_file"), *RAW_DATA_COLUMNS)
    cleaned = clean(file, RAW_DATA_COLUMNS, [RAW_ORDER_KEY], RAW_DATE_COLUMNS, actions=actions)
    ok, one, none = F.size(broken_rules()) == 0, F.lit(1), F.lit(0)
    read = raw.select("file_name", one.alias("read"), F.when(kept, 0).otherwise(1).alias("dropped"), none.alias("bad"), none.alias("loaded"))
    left = cleaned.select("source_file", none, none, F.when(ok, 0).otherwise(1), F.when(ok, 1).otherwise(0))
    sums = read.union(left).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("read", "dropped", "bad", "loaded")])
    return sums.select(
        "file_name",
        F.col("read").alias("rows_read"),
        F.col("dropped").alias("rows_dropped"),
        (F.col("read") - F.col("dropped") - F.col("bad") - F.col("loaded")).alias("rows_repeated"),
        F.col("bad").alias("rows_quarantined"),
        F.col("loaded").alias("rows_loaded"),
    )


@contextmanager
def single_run(spark: SparkSession, target: str, stale_after_seconds: float = 300.0, beat_seconds: float = 30.0):
    """Allow one active run per target.

    The run that creates the target's lock record holds the lock, and touches
    the record every ``beat_seconds``. A record untouched for
    ``stale_after_seconds`` belongs to a run that died: the next run renames
    it out of the way, which only one can do, so no manual cleanup is needed.
    """
    fs = ClusterFs(spark, target)
    lock = f"{target}/_locks/active.json"
    me = snapshots.new_run_id()
    if not fs.create_exclusive(lock, json.dumps({"run_id": me})):
        _retire_stale(fs, lock, stale_after_seconds, target)
        if not fs.create_exclusive(lock, json.dumps({"run_id": me})):
            raise RuntimeError(f"another refresh of {target} is starting")
    stop = threading.Event()

    def beat() -> None:
        while not stop.wait(beat_seconds):
            fs.touch(lock)

    beater = threading.Thread(target=beat, daemon=True)
    beater.start()
    try:
        yield me
    finally:
        stop.set()
        beater.join()
        if fs.exists(lock) and json.loads(fs.read_text(lock))["run_id"] == me:
            fs.delete(lock)


def _retire_stale(fs: ClusterFs, lock: str, stale_after_seconds: float, target: str) -> None:
    """Move a dead run's lock aside; raise if its run is alive."""
    owner = json.loads(fs.read_text(lock))["run_id"]
    if fs.age_seconds(lock) < stale_after_seconds:
        raise RuntimeError(f"another refresh of {target} is running ({owner})")
    aside = lock.replace("active.json", f"dead-{snapshots.new_run_id()}.json")
    if fs.rename(lock, aside) and json.loads(fs.read_text(aside))["run_id"] != owner:
        fs.rename(aside, lock)  # a new run had taken over in between
        raise RuntimeError(f"another refresh of {target} is running")


def run_scheduled(
    spark: SparkSession,
    read_input,
    target: str,
    quarantine: str | None = None,
    on_violation: str = FAIL,
    retries: int = 1,
    retry_delay_seconds: float = 120.0,
    log=print,
    malformed: str | None = None,
) -> RefreshResult:
    """Run the refresh under a single-run lock, retrying after a pause.

    ``read_input(spark)`` returns the raw export, or, if a table for
    ``malformed`` records is named, the lines of CSV files. Contract violations are
    not retried: the same input would break the same rules.
    """
    job = refresh if malformed is None else partial(refresh_from_csv, malformed=malformed)
    with single_run(spark, target):
        attempt = 0
        while True:
            try:
                return job(read_input(spark), target=target, quarantine=quarantine, on_violation=on_violation, log=log)
            except ContractViolation:
                raise
            except Exception as err:
                if attempt >= retries:
                    raise
                attempt += 1
                log(f"refresh failed ({err!r}); retry {attempt} in {retry_delay_seconds:.0f}s")
                time.sleep(retry_delay_seconds)


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``python -m larder.plans.refresh INPUT TARGET [--quarantine Q] [--malformed M]``."""
    import argparse

    parser = argparse.ArgumentParser(description="Refresh the inventory table from a raw export.")
    parser.add_argument("input", help="raw export: Parquet dataset, or a folder of CSV files with --malformed")
    parser.add_argument("target", help="inventory table folder")
    parser.add_argument("--quarantine", help="quarantine table folder; loads passing rows instead of failing")
    parser.add_argument("--malformed", help="read CSV files, and keep malformed records in this table folder")
    parser.add_argument("--views", help="database of the shared catalog in which to publish the report views")
    parser.add_argument("--retries", type=int, default=1)
    parser.add_argument("--retry-delay", type=float, default=120.0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("larder-refresh").getOrCreate()
    mode = QUARANTINE if args.quarantine else FAIL
    try:
        run_scheduled(
            spark,
            lambda s: csv_text.lines_from_files(s, args.input) if args.malformed else s.read.parquet(args.input),
            args.target,
            args.quarantine,
            mode,
            args.retries,
            args.retry_delay,
            malformed=args.malformed,
        )
        if args.views:
            publish_lasting_views(spark, args.target, args.views)
    except ContractViolation as err:
        print(str(err), file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
