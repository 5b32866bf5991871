"""Jobs over landed match documents: strict field reads, picks, failures, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import local_game_date
from ..functions.labels import lane_label, queue_label
from ..functions.text import name_key
from ..operators import documents as D
from ..sources.tables import Tables, read_table


def extract_match_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every participant of each chosen document with strictly typed fields."""
    return D.extract_match_fields(read_table(spark, base_dir, "match_documents"))


def _classified_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    pairs = D.distinct_listed_pairs(t.match_index)
    return D.classify_pairs(pairs, D.parsed_matches(t.match_documents, pairs))


def pick_participant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which element of the document is each listed player: found, malformed or absent."""
    c = _classified_listings(spark, base_dir)
    return c.where(F.col("parts").isNotNull()).select("puuid", "match_id", "slot", "outcome")


def split_failed_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed (puuid, match) as summarised or failed, with the reason."""
    c = _classified_listings(spark, base_dir)
    return c.select("puuid", "match_id", "ok", "failure_reason")


def match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen-field summary of every listed (puuid, match) that reads cleanly.

    Names and tags are echoed from the caller in the request jobs; here the
    row is keyed by puuid instead.
    """
    c = _classified_listings(spark, base_dir)
    return c.where(F.col("ok")).select("puuid", "match_id", *D.summary_columns(c))


def default_null_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants with an explicit null champion, position or puuid, with defaults applied."""
    rows = D.participant_rows(read_table(spark, base_dir, "match_documents"))
    hit = ((F.col("champion_state") == "null") | (F.col("position_state") == "null")
           | (F.col("puuid_state") == "null"))
    return rows.where(hit).select(
        "match_id", F.col("slot").cast("int").alias("slot"),
        F.when(F.col("puuid_state") == "null", F.lit("")).otherwise(F.col("puuid")).alias("puuid"),
        F.when(F.col("champion_state") == "null", F.lit("")).otherwise(F.col("champion")).alias("champion"),
        F.when(F.col("position_state") == "null", F.lit("未知")).otherwise(F.col("team_position")).alias("team_position"),
    )


def label_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = D.participant_rows(read_table(spark, base_dir, "match_documents"))
    return rows.where(F.col("position_state") != "invalid").select(
        "match_id", F.col("slot").cast("int").alias("slot"),
        F.col("team_position").alias("position"), lane_label(F.col("team_position")).alias("lane_name"))


def label_queues(spark: SparkSession, base_dir: str) -> DataFrame:
    m = D.match_rows(read_table(spark, base_dir, "match_documents"))
    return m.where(F.col("queue_id").isNotNull()).select(
        "match_id", "queue_id", queue_label(F.col("queue_id")).alias("game_mode"))


def local_game_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = D.match_rows(read_table(spark, base_dir, "match_documents"))
    return m.where(F.col("game_start_ms").isNotNull()).select(
        "match_id", "game_start_ms", local_game_date(F.col("game_start_ms")).alias("game_date"))


def total_cs(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = D.participant_rows(read_table(spark, base_dir, "match_documents"))
    s = F.col("lane_cs").cast("long") + F.col("jungle_cs").cast("long")
    over = s > F.lit(D.INT_MAX)
    return rows.where(F.col("lane_cs").isNotNull() & F.col("jungle_cs").isNotNull()).select(
        "match_id", F.col("slot").cast("int").alias("slot"),
        F.when(~over, s.cast("int")).alias("total_cs"), over.alias("overflow"))


def join_queue_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue names from the definitions table, falling back to the fixed labels.

    The definitions table is fixed-size (one row per game mode), so it is
    broadcast to the match rows.
    """
    t = Tables(spark, base_dir)
    q = (t.queue_definitions.groupBy("queue_id")
         .agg(F.max_by(F.struct("name", "description"), "updated_at").alias("d"))
         .select("queue_id", F.col("d.name").alias("q_name"), F.col("d.description").alias("description")))
    m = D.match_rows(t.match_documents).where(F.col("queue_id").isNotNull())
    j = m.select("match_id", "queue_id").join(q, "queue_id", "left")
    return j.select(
        "match_id", "queue_id",
        F.coalesce(F.col("q_name"), queue_label(F.col("queue_id"))).alias("queue_name"),
        "description", F.col("q_name").isNotNull().alias("from_table"))


def participant_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose participant list has the wrong size or repeated/missing puuids."""
    m = D.parsed_matches(read_table(spark, base_dir, "match_documents"))
    m = m.where(F.col("parts").isNotNull() & F.col("queue_id").isNotNull())
    strings = F.transform(F.filter("parts", lambda e: e["puuid_state"] == "string"),
                          lambda e: e["puuid"])
    nulls = F.filter("parts", lambda e: (e["puuid_state"] == "null") | e["puuid_missing"])
    out = m.select(
        "match_id", "queue_id",
        F.when(F.col("queue_id") == 1700, 16).otherwise(10).alias("expected"),
        F.size("parts").alias("participants"),
        F.size(nulls).alias("null_puuids"),
        (F.size(strings) - F.size(F.array_distinct(strings))).alias("repeated_puuids"))
    return out.where((F.col("participants") != F.col("expected"))
                     | (F.col("null_puuids") > 0) | (F.col("repeated_puuids") > 0))


def unmatched_participants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants off the roster whose in-game Riot ID matches a member (a rotated puuid)."""
    t = Tables(spark, base_dir)
    players = t.players
    rows = D.participant_rows(t.match_documents).where(F.col("puuid_state") == "string")
    off = rows.join(players.select("puuid").distinct(), "puuid", "left_anti")
    off = off.where(F.col("riot_name").isNotNull() & F.col("riot_tag").isNotNull()).select(
        "match_id", F.col("slot").cast("int").alias("slot"), "puuid",
        name_key(F.col("riot_name")).alias("nk"), name_key(F.col("riot_tag")).alias("tk"))
    keys = players.where(F.col("game_name").isNotNull() & F.col("tag_line").isNotNull()).select(
        "player_id", name_key(F.col("game_name")).alias("nk"), name_key(F.col("tag_line")).alias("tk"))
    return off.join(keys, ["nk", "tk"], "inner").select("match_id", "slot", "puuid", "player_id")
