"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """crc32 of the key's text, modulo ``folds``: which fold a row belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sample_per_label(labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Distinct keys with their label, about ``per_label`` of each label.

    Which keys are taken depends on a hash of the key alone, so the sample is
    the same on every run. Rows without a key or label are left out; of a key
    with several labels the largest counts.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(key).agg(F.max(label).alias(label))
    counts = known.groupBy(label).agg(F.count("*").alias("__rows"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return (
        known.join(counts, label)
        .where(place * F.col("__rows") < per_label)
        .select(key, label)
    )


def sampled_texts(docs: DataFrame, chosen: DataFrame, key: str, label: str) -> tuple[list[str], list]:
    """Texts and labels of the chosen documents, in a fixed order.

    ``chosen`` is bounded by the sample's size, which is why it may be sent to
    every task and its texts to the program that fits the model.
    """
    rows = docs.select(key, "text").join(F.broadcast(chosen), key).where(F.col("text").isNotNull())
    table = rows.select(F.col(key).cast("string").alias("key"), "text", F.col(label).alias("label")).toArrow()
    table = table.sort_by([("key", "ascending"), ("text", "ascending")])
    return table.column("text").to_pylist(), table.column("label").to_pylist()
