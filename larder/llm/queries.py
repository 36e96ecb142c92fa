"""Runnable text queries: each reads whole tables of a data folder.

A data folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text). Tokenizer files
are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    language_id,
    lexical_search,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
)
from larder.llm.samples import fold
from larder.llm.tokens import read_definition
from larder.sources.tables import read_table
from larder.workspace import scratch_table

SHARDS = 24
SHINGLE_WORDS, HASH_DISTANCE = 4, 4
PASSAGE_WORDS = 50
HITS = 10
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _predicted(scored: DataFrame, held_out: Column, limit: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out."""
    docs, labels = _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = quality_classifier.train(docs, labels.where(~held_out), "quality")
    return _predicted(quality_classifier.score_quality(docs, model, ["doc_id"]), held_out, 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    docs, labels = _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs, labels.where(~held_out), "toxic")
    return _predicted(toxicity.score_toxicity(docs, model, ["doc_id"]), held_out, 0.3)


def url_verdicts(pages: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Whether each page may be used, by the rules for its host and the list of unwanted URLs."""
    judged = url_filter.judge_urls(pages.select("page_id", "url"), unwanted, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files and reads them back, with a checksum of each one's ids."""
    folder = scratch_table(spark, "token-files")
    files = token_files.write_token_files(_documents(spark, data_dir), folder, tokenizer_file())
    found = token_files.read_token_files(spark, files, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts all documents into shards with near equal numbers of bytes; copies of a text lie together."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.assign_shards(rows, F.col("text_hash"), F.col("size"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge_quality(_documents(spark, data_dir)).drop("n_lines")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_sequences(_documents(spark, data_dir), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir), SHINGLE_WORDS, HASH_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a fifth of the documents is held out."""
    docs = _documents(spark, data_dir)
    held_out = fold("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return lexical_search.search(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), HITS)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level tokenizer line up with those of the piece tokenizer in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokens(_documents(spark, data_dir), read_definition(tokenizer_file()), pieces)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds too."""
    found = repeated_passages.remove_repeats(_documents(spark, data_dir), ["doc_id"], PASSAGE_WORDS)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
