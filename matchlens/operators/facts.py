"""Statistics over the per-player fact table and the matches table.

Aggregations are partial hash aggregates (map-side combine), so a player
with a third of all facts is pre-aggregated on every partition before the
shuffle. Ordered per-player computations (streaks, sessions) use windows
partitioned by player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import local_date, local_month, micros_from_utc
from ..functions.labels import queue_label


def kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """(sum kills + sum assists) / max(sum deaths, 1), sums in 64-bit."""
    return ((F.sum(kills.cast("long")) + F.sum(assists.cast("long")))
            / F.greatest(F.sum(deaths.cast("long")), F.lit(1))).cast("double")


def recent_facts(facts: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("player_id").orderBy(F.col("game_date").desc(), F.col("match_id").desc())
    return (facts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
            .select("player_id", F.col("rank").cast("int"), "match_id", "game_date"))


def player_stats(facts: DataFrame) -> DataFrame:
    return facts.groupBy("player_id").agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win")).cast("long").alias("wins"),
        (F.count_if(F.col("win")) / F.count("*")).cast("double").alias("win_rate"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"),
        F.avg(F.col("lane_cs").cast("long") + F.col("jungle_cs").cast("long")).alias("mean_cs"),
        F.avg(F.col("gold").cast("double")).alias("mean_gold"))


def player_queue_stats(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Games, wins and KDA of each player by queue, to compare ranked and casual play."""
    j = facts.join(matches.select("match_id", "queue_id"), "match_id")
    return j.groupBy("player_id", "queue_id").agg(
        F.count("*").alias("games"), F.count_if(F.col("win")).alias("wins"),
        (F.count_if(F.col("win")) / F.count("*")).alias("win_rate"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda")).select(
        "player_id", "queue_id", queue_label(F.col("queue_id")).alias("game_mode"), "games", "wins", "win_rate", "kda")


def champion_matchups(participants: DataFrame) -> DataFrame:
    """Results of each champion against each other in the same position on opposite sides.

    Pairs are made within one match and position, so their number is bounded
    by the players of a match.
    """
    some = participants.where(F.col("ok") & (F.col("team_position") != "") & F.col("champion_id").isNotNull() & F.col("team_id").isNotNull())
    a, b = (some.select("match_id", "team_position", F.struct("champion_id", "team_id", "win", "gold").alias(side)) for side in "ab")
    pairs = a.join(b, ["match_id", "team_position"]).where("a.champion_id < b.champion_id AND a.team_id != b.team_id")
    return pairs.groupBy("team_position", F.col("a.champion_id").alias("champion_a"), F.col("b.champion_id").alias("champion_b")).agg(
        F.count("*").alias("games"), F.count_if(F.col("a.win")).alias("a_wins"),
        (F.count_if(F.col("a.win")) / F.count("*")).alias("a_win_rate"),
        F.avg(F.col("a.gold").cast("long") - F.col("b.gold").cast("long")).alias("mean_gold_lead"))


def rank_players(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("team_position", "player_id").agg(
        F.count("*").cast("long").alias("games"),
        (F.count_if(F.col("win")) / F.count("*")).cast("double").alias("win_rate"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"))
    # Rank = 1 + players with a strictly higher win rate in the position. The
    # window runs over distinct (position, win rate) values, a much smaller
    # table than the players, and the rank joins back on the value.
    values = per.groupBy("team_position", "win_rate").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("team_position").orderBy(F.col("win_rate").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = values.select(F.col("team_position").alias("_pos"), F.col("win_rate").alias("_wr"),
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return per.join(ranks, F.col("team_position").eqNullSafe(F.col("_pos"))
                    & (F.col("win_rate") == F.col("_wr"))).select(
        "team_position", "player_id", "games", "win_rate", "kda", "rank")


def position_stats(facts: DataFrame) -> DataFrame:
    return facts.groupBy("team_position").agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win")).cast("long").alias("wins"),
        (F.count_if(F.col("win")) / F.count("*")).cast("double").alias("win_rate"),
        F.avg(F.col("lane_cs").cast("double")).alias("mean_lane_cs"),
        F.avg(F.col("jungle_cs").cast("double")).alias("mean_jungle_cs"),
        F.avg(F.col("gold").cast("double")).alias("mean_gold"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"))


def queue_monthly_mix(matches: DataFrame) -> DataFrame:
    per = matches.groupBy(local_month(F.col("game_date")).alias("month"), "queue_id").agg(
        F.count("*").cast("long").alias("matches"))
    month_total = F.sum("matches").over(Window.partitionBy("month"))
    return per.select("month", "queue_id", queue_label(F.col("queue_id")).alias("game_mode"),
                      "matches", (F.col("matches") / month_total).cast("double").alias("share"))


def player_daily_activity(facts: DataFrame) -> DataFrame:
    return facts.groupBy("player_id", local_date(F.col("game_date")).alias("day")).agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win")).cast("long").alias("wins"),
        F.min("game_date").alias("first_start"), F.max("game_date").alias("last_start"))


def _pairs(sided: DataFrame, same_side: bool) -> DataFrame:
    """Pairs of roster facts within one match (bounded by the match's participant count)."""
    a = sided.select("match_id", F.col("player_id").alias("player_a"), F.col("side").alias("side_a"),
                     F.col("win").alias("win_a"))
    b = sided.select("match_id", F.col("player_id").alias("player_b"), F.col("side").alias("side_b"),
                     F.col("win").alias("win_b"))
    j = a.join(b, "match_id").where(F.col("player_a") < F.col("player_b"))
    cond = (F.col("side_a") == F.col("side_b")) if same_side else (F.col("side_a") != F.col("side_b"))
    return j.where(cond)


def duo_synergy(sided: DataFrame) -> DataFrame:
    p = _pairs(sided, True)
    return p.groupBy("player_a", "player_b").agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win_a")).cast("long").alias("wins")).withColumn(
        "win_rate", (F.col("wins") / F.col("games")).cast("double"))


def head_to_head(sided: DataFrame) -> DataFrame:
    p = _pairs(sided, False)
    return p.groupBy("player_a", "player_b").agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win_a")).cast("long").alias("a_wins"),
        F.count_if(F.col("win_b")).cast("long").alias("b_wins"))


def gold_per_minute(facts: DataFrame, matches: DataFrame) -> DataFrame:
    j = facts.select("match_id", "player_id", "gold").join(
        matches.select("match_id", "game_duration"), "match_id").where(
        F.col("game_duration").isNotNull() & (F.col("game_duration") != 0))
    return j.groupBy("player_id").agg(
        F.count("*").cast("long").alias("games"),
        (F.sum(F.col("gold").cast("double")) / (F.sum(F.col("game_duration").cast("double")) / 60)).alias("gold_per_minute"),
        F.max(F.col("gold") / (F.col("game_duration") / 60)).cast("double").alias("best"))


def win_streaks(facts: DataFrame) -> DataFrame:
    """Runs of equal outcomes per player (gaps and islands over an ordered window)."""
    w = Window.partitionBy("player_id").orderBy("game_date", "match_id")
    runs = (facts.select("player_id", "game_date", "match_id", "win")
            .withColumn("_chg", F.when(F.lag("win").over(w).eqNullSafe(F.col("win")), 0).otherwise(1))
            .withColumn("run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    per_run = runs.groupBy("player_id", "run").agg(
        F.first("win").alias("win"), F.count("*").alias("len"))
    return per_run.groupBy("player_id").agg(
        F.sum("len").cast("long").alias("games"),
        F.coalesce(F.max(F.when(F.col("win"), F.col("len"))), F.lit(0)).cast("int").alias("longest_win"),
        F.coalesce(F.max(F.when(~F.col("win"), F.col("len"))), F.lit(0)).cast("int").alias("longest_loss"),
        F.max_by(F.when(F.col("win"), F.col("len")).otherwise(-F.col("len")), "run").cast("int").alias("current"))


def play_sessions(facts: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    w = Window.partitionBy("player_id").orderBy("game_date", "match_id")
    prev = F.lag("game_date").over(w)
    gap = micros_from_utc(F.col("game_date")) - micros_from_utc(prev)
    s = (facts.select("player_id", "game_date", "match_id", "win")
         .withColumn("_new", F.when(prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
         .withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return s.groupBy("player_id", "session").agg(
        F.min("game_date").alias("session_start"), F.max("game_date").alias("session_end"),
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win")).cast("long").alias("wins")).drop("session")
