"""What status each item had when, from status exports that arrive in any order.

An item's rows are put in order of when their file was written. Rows that follow
each other with the same status make one period. A busy item may have a large
part of all rows, so rows are ordered within an item and a month; what
crosses months is worked out from one summary per item and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.sources import snapshots
from larder.streaming.export_stream import LANDED, keep_received, read_received, start_file_stream

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Status_", T.StringType()),
    ]
)


def sightings(exports: DataFrame) -> DataFrame:
    """One row per item and time: of rows written at the same time the last one counts."""
    known = exports.where(F.col("Product_ID").isNotNull() & F.col("Status_").isNotNull())
    last = F.max(F.struct("row_no", F.col("Status_").alias("status"))).alias("last")
    found = known.groupBy(F.col("Product_ID").alias("product_id"), F.col("exported_at").alias("at")).agg(last)
    return found.select("product_id", "at", "last.row_no", "last.status")


def changes(seen: DataFrame) -> DataFrame:
    """The sightings at which an item's status changed, its first one included.

    ``place`` counts the item's sightings up to there. ``next_at`` and
    ``next_place`` are those of the item's next change; for the last change they are
    null and one more than its sightings. ``before`` is the status it had.
    """
    rows = seen.withColumn("month", F.trunc("at", "month"))
    part = Window.partitionBy("product_id", "month").orderBy("at")
    rows = rows.withColumns({"before": F.lag("status").over(part), "place": F.row_number().over(part)})
    ends = [F.min_by("status", "at").alias("first_status"), F.max_by("status", "at").alias("last_status"), F.count("*").alias("rows")]
    item = Window.partitionBy("product_id").orderBy("month")
    months = rows.groupBy("product_id", "month").agg(*ends).select(
        "product_id",
        "month",
        F.lag("last_status").over(item).alias("earlier_status"),
        (F.sum("rows").over(item) - F.col("rows")).alias("earlier_rows"),
        F.sum("rows").over(Window.partitionBy("product_id")).alias("all_rows"),
    )
    placed = rows.join(months, ["product_id", "month"]).select(
        "product_id", "month", "at", "status", "all_rows",
        F.coalesce("before", "earlier_status").alias("before"),
        (F.col("place") + F.col("earlier_rows")).alias("place"),
    )
    changed = placed.where(F.col("before").isNull() | (F.col("before") != F.col("status")))
    # the next change lies in the same month, or is the first one of a later month
    firsts = changed.groupBy("product_id", "month").agg(F.min(F.struct("at", "place")).alias("first"))
    firsts = firsts.select("product_id", "month", F.lead("first").over(item).alias("later"))
    ahead = F.lead(F.struct("at", "place")).over(part)
    ahead = changed.withColumn("ahead", ahead).join(firsts, ["product_id", "month"]).withColumn("next", F.coalesce("ahead", "later"))
    return ahead.select(
        "product_id", "status", "before", "at", "place", F.col("next.at").alias("next_at"),
        F.coalesce("next.place", F.col("all_rows") + 1).alias("next_place"),
    )


def status_periods(seen: DataFrame) -> DataFrame:
    """``product_id``, ``status``, ``valid_from``, ``valid_to`` and ``sightings`` of each period."""
    return changes(seen).select(
        "product_id",
        "status",
        F.col("at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        (F.col("next_place") - F.col("place")).cast("bigint").alias("sightings"),
    )


def start_history_stream(
    spark: SparkSession,
    landing: str,
    received: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table ``target`` of status periods up to date with the files in ``landing``.

    The state is ``received``: the sightings of each file, kept once per file
    however often it is replayed. A batch works out anew the periods of the items
    it mentions, from all their sightings, so that late files correct earlier
    periods; the periods of other items are carried over.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = batch.where(F.col("Product_ID").isNotNull() & F.col("Status_").isNotNull())
        seen = keep_received(known.select(LANDED, "row_no", "exported_at", "Product_ID", "Status_"), received)
        every = read_received(session, received, T.StructType([f for f in STATUS_SCHEMA if f.name != "file_name"]))
        if not snapshots.exists(session, target):
            periods = status_periods(sightings(every))
            snapshots.replace(periods, target, periods.schema)
            return
        touched = seen.select(F.col("Product_ID").alias("product_id")).distinct()
        theirs = every.join(touched, every.Product_ID == touched.product_id, "left_semi")
        others = snapshots.read(session, target).join(touched, "product_id", "left_anti")
        snapshots.replace(others.union(status_periods(sightings(theirs))), target)

    return start_file_stream(spark, landing, STATUS_SCHEMA, process, checkpoint, files_per_batch, available_now)


def daily_status_trend(exports: DataFrame) -> DataFrame:
    """Items in each status at the end of every day with exports, and those that entered it that day.

    Columns: ``day``, ``status``, ``items``, ``entered``. An item keeps its status until
    it is seen with another one. Late files count for the day they were written.
    """
    ends = sightings(exports).groupBy("product_id", F.to_date("at").alias("day")).agg(F.max_by("status", F.struct("at", "row_no")).alias("status"))
    moves = changes(ends.select("product_id", F.col("day").cast("timestamp_ntz").alias("at"), "status"))
    steps = moves.select(F.to_date("at").alias("day"), "status", F.lit(1).alias("came"), F.lit(0).alias("left"))
    gone = moves.where(F.col("before").isNotNull()).select(F.to_date("at"), "before", F.lit(0), F.lit(1))
    daily = steps.union(gone).groupBy("day", "status").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    # from here on there is at most a row per day and status
    seen_days = exports.where(F.col("Product_ID").isNotNull() & F.col("Status_").isNotNull()).select(F.to_date("exported_at").alias("day"))
    days = seen_days.distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    status = Window.partitionBy("status").orderBy("number")
    held = daily.join(days, "day").select(
        "status",
        "came",
        F.sum(F.col("came") - F.col("left")).over(status).alias("items"),
        "number",
        F.lead("number").over(status).alias("until"),
    )
    until = F.coalesce("until", F.lit(days.count() + 1)) - 1
    spread = held.where(F.col("items") > 0).withColumn("since", F.col("number")).withColumn("number", F.explode(F.sequence("number", until)))
    return spread.join(days, "number").select(
        "day",
        "status",
        F.col("items").cast("bigint"),
        F.when(F.col("number") == F.col("since"), F.col("came")).otherwise(0).cast("bigint").alias("entered"),
    )
