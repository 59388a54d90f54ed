"""The corpus operators applied to the tables ``documents``, ``labels`` and ``benchmark`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.llm import bpe, collocations, decontaminate, divergence, langid, lines, lm, pii, quality, secrets, simhash, token_files, toxicity
from martpulse.llm.text import id_fold
from martpulse.session import job_dir
from martpulse.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model learned from four fifths of the labelled ones.

    ``held_out`` marks the other fifth; a document is ``predicted`` toxic from a score of 0.5 on.
    """
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs.where(id_fold("doc_id", 5) != 0), read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model, ["doc_id"]).select(
        "row.doc_id", (id_fold("row.doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("found.segments").alias("passages"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the texts and languages of three quarters of them (``held_out``: the rest)."""
    docs = read_table(spark, data_dir, "documents")
    filters = langid.train(docs.where(id_fold("doc_id", 4) != 2))
    return langid.predict(docs, filters, ["doc_id"]).select(
        "row.doc_id", (id_fold("row.doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and a digest of those items' ids."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", F.col("found.words").alias("n_words"), F.col("found.n_hit").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.matches").alias("passages"),
    )


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as ORC files and return each document's place and checksum, read from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = os.path.join(job_dir(spark, "token-files"), "ids")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), definition, path)
    return token_files.token_index(spark, path)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and return digests of both."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks, ["doc_id"]).select("row.doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the lowest id among its near duplicates (three words a shingle, three bits apart)."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, found with a new ledger: counts of the first three kinds, a digest of their places, all places."""
    found = secrets.secrets(read_table(spark, data_dir, "documents"), os.path.join(job_dir(spark, "secret-ledger"), "ledger"))
    base = [kind for kind, *_ in secrets.RULES[:3]]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(
        listed(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its statistics are near those of a language."""
    docs = read_table(spark, data_dir, "documents")
    return quality.measure(docs, quality.learn(docs), ["doc_id"]).select(
        "row.doc_id", *(f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")),
        F.col("found.characters").alias("character_distance"), F.col("found.words").alias("word_distance"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the strict kinds, a digest of their places, all places."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.personal_data(docs, pii.learn(docs), ["doc_id"])
    base = list(pii.STRICT)
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, base), F.sha2(
        listed(F.filter("spans", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by a model of six sevenths of them (``held_out``: the rest)."""
    docs = read_table(spark, data_dir, "documents")
    return lm.score(docs, id_fold("doc_id", 7) != 2, ["doc_id"]).select(
        "row.doc_id", (id_fold("row.doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together more often than their parts suggest."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that each one favours."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def repeated_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them go because other documents hold them too, and a digest of the text left."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", F.col("lines").alias("n_lines"), F.col("dropped").alias("n_dropped"),
        F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
