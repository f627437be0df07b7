"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage works on what the one before kept. Stages are written to Parquet in
between, so a failure repeats one stage at most and no plan grows long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.exact_dedup import find_copies
from razao.llm.packing import pack_documents
from razao.llm.quality_rules import judge_quality
from razao.llm.repeats import remove_repeats
from razao.llm.simhash import near_duplicates
from razao.llm.words import read_parquet
from razao.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give each row a ``row_key`` of its own, as ids may repeat or be null.

    The keys depend on how tasks read the rows, so they are fixed by writing them.
    """
    path = os.path.join(work_dir(spark, "corpus"), "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal text."""
    rows = with_row_keys(spark, docs)
    dropped = find_copies(rows, "row_key", order_col="doc_id").filter("not kept").select("row_key")
    return rows.join(dropped, "row_key", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group."""
    rows = with_row_keys(spark, docs)
    dropped = near_duplicates(rows, "row_key", order_col="doc_id").filter(
        "row_key <> component_id").select("row_key")
    return rows.join(dropped, "row_key", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that earlier documents hold; drop documents of which nothing is left."""
    cut = remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of fixed length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_parquet(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(work_dir(spark, "corpus"), name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
