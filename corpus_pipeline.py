"""From raw documents to packed training sequences, in five stages.

Each stage gets the documents that the one before it kept, as a DataFrame read
from Parquet. All but the last return the columns of ``documents``: the
quality classifier, the quality rules and the search for benchmark items
remove documents, and of each group of near duplicates one document stays.
The last stage cuts what is left into sequences.

Every row is judged by itself, also where ``doc_id`` is null or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, packing, quality_classifier, quality_rules, simhash
from larder.llm.queries import HASH_DISTANCE, SHINGLE_WORDS, tokenizer_file
from larder.llm.work_tables import row_key, stored
from larder.sources.tables import read_table

GOOD_ENOUGH = 0.5
ROW = "__row"


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, takes for good ones."""
    every = read_table(spark, sf_dir, "documents")
    model = quality_classifier.train(every, read_table(spark, sf_dir, "labels"), "quality")
    scored = quality_classifier.score_quality(docs, model, docs.columns, "__score")
    return scored.where(F.col("__score") >= GOOD_ENOUGH).select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    rows = docs.withColumn(ROW, row_key(docs, "doc_id"))
    failed = quality_rules.judge_quality(rows, ROW).where(~F.col("kept")).select(ROW).distinct()
    return rows.join(failed, ROW, "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = docs.withColumn(ROW, row_key(docs, "doc_id"))
    grouped = simhash.near_duplicates(rows, SHINGLE_WORDS, HASH_DISTANCE, ROW)
    first = grouped.select(F.col("component_id").alias(ROW)).distinct()
    return rows.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    rows = docs.withColumn(ROW, row_key(docs, "doc_id"))
    leaks = decontamination.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), ROW).select(ROW).distinct()
    return rows.join(leaks, ROW, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, in pieces of documents."""
    return packing.pack_sequences(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_low_scores),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
