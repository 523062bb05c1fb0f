"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import (
    embedding_dedup,
    html_extraction,
    mixing,
    near_dedup,
    packing,
    phrase_index,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_counts,
    token_files,
)
from screenwise.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, length and checksum of each."""
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return token_files.read_token_files(files)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, as counts and spans."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_pages(_table(spark, tables_dir, "pages"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its cell, tokens, and how many copies of it the mix has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    mixed = mixing.with_mix(docs, tokenizer=tokenizer_path(WORD_TOKENIZER))
    return mixed.select("doc_id", "source", "lang", "mix.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte network's probability of good quality for every document."""
    return quality_classifier.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack(packing.cut_pieces(_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER)))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the heading, tables and body of every document."""
    return token_counts.count_by_section(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and of which."""
    index = phrase_index.build_index(_table(spark, tables_dir, "documents"))
    counted = phrase_index.count_hits(index, phrase_index.find_passages(index, _table(spark, tables_dir, "benchmark")))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return counted.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated")
    )
