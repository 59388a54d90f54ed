"""Prepare a text corpus for training: five filters and transformations in a row.

Each stage takes the documents that the one before it kept. ``run`` stores
every stage's result in the shared checkpoint folder, so a failure later on
repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.llm import bpe, decontaminate, pii, simhash, toxicity
from martpulse.session import job_dir
from martpulse.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the table ``labels`` does not find toxic."""
    return toxicity.reject_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with the table ``benchmark``."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = pii.mask(docs, pii.learn(docs))
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", size)
    return masked


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text: doc_id, n_tokens, ids, exact."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, ranks, ["doc_id"]).select("row.doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"), "found.ids", "found.exact")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last one's result."""
    folder, docs = job_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
