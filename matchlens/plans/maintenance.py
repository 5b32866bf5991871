"""Maintenance jobs over landed tables that write a cleaned table and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.store import write_new
from ..sources.tables import read_table
from .requests import dedupe_documents


def dedupe_match_documents(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one current fetch per match id and return the written rows."""
    out_path = out_path or new_work_path(spark, "documents-deduped")
    write_new(dedupe_documents(read_table(spark, base_dir, "match_documents")), out_path)
    return spark.read.parquet(out_path)


MERGED_INDEX_COLUMNS = ["puuid", "match_id", "game_start_ms", "first_listed", "last_listed", "listings"]


def merge_index_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of raw listings into a merged index.

    The merged index keeps the distinct listing times of each pair (a small
    array per pair) so an exact repeat that arrives in a later batch is not
    counted twice; every other column is a max or min. Merging is therefore
    associative and idempotent.
    """
    b = batch.select("puuid", "match_id", "game_start_ms", F.array("listed_at").alias("listed_times"))
    if previous is not None:
        b = b.unionByName(previous.select("puuid", "match_id", "game_start_ms", "listed_times"))
    g = b.groupBy("puuid", "match_id").agg(
        F.max("game_start_ms").alias("game_start_ms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("listed_times")))).alias("listed_times"))
    return g.select("puuid", "match_id", "game_start_ms",
                    F.col("listed_times")[0].alias("first_listed"),
                    F.element_at("listed_times", -1).alias("last_listed"),
                    F.size("listed_times").cast("long").alias("listings"),
                    "listed_times")


def merge_match_index(spark: SparkSession, base_dir: str, previous_path: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Merge the landed listings into the stored index (if any) and write a new version."""
    previous = spark.read.parquet(previous_path) if previous_path else None
    merged = merge_index_batch(previous, read_table(spark, base_dir, "match_index"))
    out_path = out_path or new_work_path(spark, "match-index-merged")
    write_new(merged, out_path)
    return spark.read.parquet(out_path).select(*MERGED_INDEX_COLUMNS)
