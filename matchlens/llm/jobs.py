"""The operators applied to a folder of tables: documents, benchmark, labels and conversations, each as <name>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.session import new_work_path
from matchlens.sources.tables import table_path

from . import (byte_bpe, conversation_trie, decontamination, fingerprints, language_model, licences, line_dedup, periodic_runs, secrets,
               simhash, substring_dedup, token_files, toxicity)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    return decontamination.passage_report(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return substring_dedup.repeated_passage_report(read(spark, base_dir, "documents"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_dedup.shared_line_report(read(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return simhash.near_duplicate_report(read(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return toxicity.toxicity_report(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def token_id_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token ids below the shared folder, and report what the files hold."""
    with open(vocabulary("word_bpe_49k.json", folder), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_work_path(spark, "token-ids")
    token_files.write_tokens(read(spark, base_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return secrets.secret_report(read(spark, base_dir, "documents"))


def byte_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return byte_bpe.encoding_report(read(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken", folder))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return fingerprints.fingerprint_report(read(spark, base_dir, "documents"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return licences.licence_report(read(spark, base_dir, "documents"))


def shared_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversation_trie.prefix_trie(read(spark, base_dir, "conversations"))


def repeating_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return periodic_runs.run_report(read(spark, base_dir, "documents"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_model.text_scores(read(spark, base_dir, "documents"))
