"""Explicit schemas and readers for the landed and stored tables.

Every reader applies a fixed schema, so no job infers types from data and a
column that changes type upstream fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "match_documents": T.StructType([
        T.StructField("match_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", TS),
    ]),
    "match_timelines": T.StructType([
        T.StructField("match_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", TS),
    ]),
    "timeline_frames": T.StructType([
        T.StructField("match_id", T.StringType()),
        T.StructField("frame_ms", T.LongType()),
        T.StructField("participants", T.ArrayType(T.StructType([
            T.StructField("participant_id", T.IntegerType()),
            T.StructField("total_gold", T.IntegerType()),
            T.StructField("level", T.IntegerType()),
            T.StructField("x", T.IntegerType()),
            T.StructField("y", T.IntegerType()),
        ]))),
    ]),
    "match_index": T.StructType([
        T.StructField("puuid", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("game_start_ms", T.LongType()),
        T.StructField("listed_at", TS),
    ]),
    "accounts": T.StructType([
        T.StructField("puuid", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("tag_line", T.StringType()),
        T.StructField("observed_at", TS),
    ]),
    "players": T.StructType([
        T.StructField("player_id", T.LongType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("tag_line", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "roster_seed": T.StructType([
        T.StructField("puuid", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("tag_line", T.StringType()),
    ]),
    "roster_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("requested_at", TS),
        T.StructField("game_name", T.StringType()),
        T.StructField("tag_line", T.StringType()),
    ]),
    "requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("tag_line", T.StringType()),
        T.StructField("puuid", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("requested_at", TS),
    ]),
    "fetch_log": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("logged_at", TS),
        T.StructField("path", T.StringType()),
        T.StructField("upstream_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]),
    "static_versions": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("fetched_at", TS),
        T.StructField("versions", T.ArrayType(T.StringType())),
    ]),
    "static_files": T.StructType([
        T.StructField("version", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("fetched_at", TS),
    ]),
    "queue_definitions": T.StructType([
        T.StructField("queue_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("updated_at", TS),
    ]),
}

# Stored (derived) tables written by the jobs.
FACT_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("champion_id", T.IntegerType()),
    T.StructField("kills", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("win", T.BooleanType()),
    T.StructField("team_position", T.StringType()),
    T.StructField("lane_cs", T.IntegerType()),
    T.StructField("jungle_cs", T.IntegerType()),
    T.StructField("gold", T.IntegerType()),
    T.StructField("game_date", TS),
])

MATCH_SCHEMA = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("game_date", TS),
    T.StructField("game_duration", T.IntegerType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
