"""From raw documents to clean, encoded training text, stage by stage.

Each stage gets what the one before kept, and its result is written as a
table before the next one reads it. All stages but the last return documents
with their own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from matchlens.llm.jobs import read, vocabulary
from matchlens.session import new_work_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return toxicity.drop_toxic(docs, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that ten or more documents share."""
    return line_dedup.drop_shared_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stems from the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers, checked by decoding them."""
    found = byte_bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return found.select("row.doc_id", (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"), "found.ids",
                        (F.col("found.decoded") == text).alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_texts),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; returns the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
