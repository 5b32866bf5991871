"""Jobs over the normalised matches and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import local_month
from ..operators import documents as D
from ..operators import facts as FX
from ..operators import ordered
from ..operators.careers import with_earlier_puuids
from ..operators.match_store import import_documents, match_store, stored_tables
from ..operators.warehouse import FACT_COLUMNS, MATCH_COLUMNS, Normalized, normalize, side
from ..session import new_work_path
from ..sources.tables import Tables, read_table


def normalized(spark: SparkSession, base_dir: str) -> Normalized:
    t = Tables(spark, base_dir)
    return normalize(t.match_documents, t.players)


def import_matches(spark: SparkSession, documents: DataFrame, players: DataFrame, path: str) -> Normalized:
    """Merge documents into the match store at path and return its tables; see operators.match_store."""
    store = match_store(spark, path)
    import_documents(store, documents, players)
    return stored_tables(store)


def normalize_matches(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Import the landed documents into a fact store and return the stored facts."""
    t = Tables(spark, base_dir)
    store = store or new_work_path(spark, "match-store")
    return import_matches(spark, t.match_documents, t.players, store).facts


def normalized_matches_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized(spark, base_dir).matches.select(*MATCH_COLUMNS)


def career_match_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of roster members over every puuid they have had, so a changed puuid does not cut their statistics."""
    t = Tables(spark, base_dir)
    facts = normalize(t.match_documents, with_earlier_puuids(t.players, t.accounts)).facts
    return facts.select("match_id", "player_id", "puuid", *FACT_COLUMNS[2:])


def recent_player_facts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return FX.recent_facts(normalized(spark, base_dir).facts, n)


def player_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.player_stats(normalized(spark, base_dir).facts)


def player_queue_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    n = normalized(spark, base_dir)
    return FX.player_queue_stats(n.facts, n.matches)


def champion_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.champion_matchups(D.participant_rows(read_table(spark, base_dir, "match_documents")))


def rank_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.rank_players(normalized(spark, base_dir).facts)


def position_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.position_stats(normalized(spark, base_dir).facts)


def queue_monthly_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.queue_monthly_mix(normalized(spark, base_dir).matches)


def player_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.player_daily_activity(normalized(spark, base_dir).facts)


def duo_synergy(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.duo_synergy(side(normalized(spark, base_dir).facts))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return FX.head_to_head(side(normalized(spark, base_dir).facts))


def gold_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    n = normalized(spark, base_dir)
    return FX.gold_per_minute(n.facts, n.matches)


def win_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest runs per player, computed over range-partitioned facts (skew-safe)."""
    return ordered.win_streaks(normalized(spark, base_dir).facts)


def play_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 7200) -> DataFrame:
    """Play sessions per player, computed over range-partitioned facts (skew-safe)."""
    return ordered.play_sessions(normalized(spark, base_dir).facts, gap_seconds)


def match_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match counts and duration statistics per queue and Taipei month."""
    m = D.match_rows(read_table(spark, base_dir, "match_documents"))
    m = m.where(F.col("queue_id").isNotNull() & F.col("game_start_ms").isNotNull()
                & F.col("game_duration").isNotNull())
    month = local_month(D.match_utc(m))
    return m.groupBy("queue_id", month.alias("month")).agg(
        F.count("*").cast("long").alias("matches"),
        F.avg(F.col("game_duration").cast("double")).alias("mean_s"),
        F.min("game_duration").alias("min_s"), F.max("game_duration").alias("max_s"),
        F.count_if(F.col("game_duration") < 300).cast("long").alias("remakes"))


# ---- referential checks over the normalised tables --------------------------

def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphans: match -> queue, fact -> match, fact -> player."""
    t = Tables(spark, base_dir)
    n = normalize(t.match_documents, t.players)
    queues = t.queue_definitions.select("queue_id").distinct()
    mq = (n.matches.join(queues, "queue_id", "left_anti")
          .groupBy(F.col("queue_id").cast("string").alias("child_key"))
          .agg(F.count("*").alias("rows")).withColumn("relation", F.lit("match_queue")))
    fm = (n.facts.join(n.matches.select("match_id"), "match_id", "left_anti")
          .groupBy(F.col("match_id").alias("child_key")).agg(F.count("*").alias("rows"))
          .withColumn("relation", F.lit("fact_match")))
    fp = (n.facts.join(t.players.select("player_id"), "player_id", "left_anti")
          .groupBy(F.col("player_id").cast("string").alias("child_key")).agg(F.count("*").alias("rows"))
          .withColumn("relation", F.lit("fact_player")))
    return mq.unionByName(fm).unionByName(fp).select("relation", "child_key", F.col("rows").cast("long"))


def check_restricted_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which players and queue definitions are still referenced, hence not deletable."""
    t = Tables(spark, base_dir)
    n = normalize(t.match_documents, t.players)
    fact_refs = n.facts.groupBy("player_id").agg(F.count("*").alias("refs"))
    match_refs = n.matches.groupBy("queue_id").agg(F.count("*").alias("refs"))
    p = t.players.select("player_id").join(fact_refs, "player_id", "left").select(
        F.lit("player").alias("parent"), F.col("player_id").cast("string").alias("key"),
        F.coalesce("refs", F.lit(0)).cast("long").alias("references"))
    q = t.queue_definitions.select("queue_id").join(match_refs, "queue_id", "left").select(
        F.lit("queue").alias("parent"), F.col("queue_id").cast("string").alias("key"),
        F.coalesce("refs", F.lit(0)).cast("long").alias("references"))
    return p.unionByName(q).withColumn("deletable", F.col("references") == 0)
