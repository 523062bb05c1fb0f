"""A corpus from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes it as Parquet in the shared work folder and hands it to the next stage.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import mixing, near_dedup, packing, quality_rules, secret_scan
from screenwise.llm.queries import WORD_TOKENIZER, tokenizer_path
from screenwise.session import written
from screenwise.sources.tables import table_path


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer form of it if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    ratios = quality_rules.fit_likelihood_ratio(docs, quality_rules.trusted_sample(labels))
    return quality_rules.good_documents(docs, ratios)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    removed = written(near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def draw_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics get their target weights;
    those of scarce ones are repeated."""
    name = _free_name(docs, "mix")
    mixed = mixing.with_mix(docs, into=name, tokenizer=tokenizer_path(WORD_TOKENIZER))
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(0), F.col(name)["copies"]))).drop(name)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secret scan", redact_secrets),
    ("mixing", draw_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's rows."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
