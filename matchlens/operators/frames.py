"""Gold, levels and places of players over the course of a match.

A frame holds one entry for each player. Frames are reduced to the few arrays a
question needs where they are read, and meet the documents as one row per match,
so that entries are counted in place and never shuffled one by one. Repeated
frames count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000
CELL = 1000  # side of a grid cell, in map units


def first_frame_of_minute(frames: DataFrame, minute: int) -> DataFrame:
    """First frame within a minute of each match: match_id, ids, golds, levels (parallel arrays)."""
    within = frames.where((F.col("frame_ms") >= minute * MINUTE_MS) & (F.col("frame_ms") < (minute + 1) * MINUTE_MS))
    entry = F.struct(F.col("participants.participant_id").alias("ids"), F.col("participants.total_gold").alias("golds"),
                     F.col("participants.level").alias("levels"))
    return within.groupBy("match_id").agg(F.min_by(entry, "frame_ms").alias("f")).select("match_id", "f.*")


def gold_by_minute(frames: DataFrame) -> DataFrame:
    """Gold of players 1 to 10, in that order, in the first frame of each minute.

    A minute is left out if its first frame lacks one of the ten or their gold,
    or holds one of them twice.
    """
    entries = F.filter(F.arrays_zip(F.col("participants.participant_id").alias("id"), F.col("participants.total_gold").alias("gold")),
                       lambda e: e["id"].between(1, 10))
    minutes = (frames.select("match_id", "frame_ms", F.floor(F.col("frame_ms") / MINUTE_MS).alias("minute"), entries.alias("entries"))
               .repartition("match_id").groupBy("match_id", "minute")
               .agg(F.min_by(F.struct("entries"), "frame_ms")["entries"].alias("entries")))
    known = F.filter("entries", lambda e: e["gold"].isNotNull())
    whole = (F.size("entries") == 10) & (F.size(known) == 10) & (F.size(F.array_distinct("entries.id")) == 10)
    return minutes.where(whole).select("match_id", "minute", F.array_sort("entries")["gold"].alias("golds"))


def gold_lead_win_rates(frames: DataFrame, matches: DataFrame) -> DataFrame:
    """How often the side with more gold won, by queue, minute and thousands of gold ahead.

    matches are ratings.decided_matches; those whose players are not numbered 1 to 10 are left out.
    """
    players = F.array_sort("players")
    numbered = matches.where(F.col("queue_id").isNotNull()).select("match_id", "queue_id", "blue_won", players.alias("players")).where(
        F.col("players.participant_id") == F.sequence(F.lit(1), F.lit(10)))
    blue_lead = F.aggregate(F.zip_with("golds", "players.blue", lambda g, blue: F.when(blue, g.cast("long")).otherwise(-g.cast("long"))),
                            F.lit(0).cast("long"), lambda total, g: total + g)
    leads = gold_by_minute(frames).join(numbered, "match_id").select("queue_id", "minute", "blue_won", blue_lead.alias("lead")).where("lead != 0")
    return leads.groupBy("queue_id", "minute", F.floor(F.abs("lead") / 1000).alias("lead_k")).agg(
        F.count("*").alias("games"), F.count_if((F.col("lead") > 0) == F.col("blue_won")).alias("leader_wins")).withColumn(
        "win_rate", F.col("leader_wins") / F.col("games"))


def lane_opponents(facts: DataFrame, participants: DataFrame) -> DataFrame:
    """Facts with the one participant who held the same position on another side, as opponent_id."""
    others = participants.where(F.col("team_id").isNotNull() & (F.col("team_position") != "")).select(
        "match_id", "team_position", F.col("team_id").alias("other_team"), F.col("participant_id").alias("opponent_id"))
    pairs = facts.select("match_id", "player_id", "team_position", "win", "team_id", "participant_id").join(
        others, ["match_id", "team_position"]).where("team_id != other_team")
    return pairs.groupBy("match_id", "player_id", "team_position", "win", "participant_id").agg(
        F.count("*").alias("opponents"), F.first("opponent_id").alias("opponent_id")).where("opponents = 1").drop("opponents")


def lane_leads(facts: DataFrame, frames: DataFrame) -> DataFrame:
    """Mean gold and level lead over the opponent per player and position, and wins of those ahead in gold.

    Takes lane_opponents and first_frame_of_minute. A fact counts if its frame
    holds both players once, with gold and level.
    """
    def of(values: str, player: str) -> Column:
        """The player's value, or null unless the frame holds the player once."""
        once = F.size(F.filter("ids", lambda i: i == F.col(player))) == 1
        return F.when(once, F.get(F.col(values), (F.array_position("ids", F.col(player)) - 1).cast("int")).cast("long"))

    leads = facts.join(frames, "match_id").select(
        "player_id", "team_position", "win", (of("golds", "participant_id") - of("golds", "opponent_id")).alias("gold"),
        (of("levels", "participant_id") - of("levels", "opponent_id")).alias("level")).where("gold IS NOT NULL AND level IS NOT NULL")
    return leads.groupBy("player_id", "team_position").agg(
        F.count("*").alias("games"), F.avg("gold").alias("mean_gold_lead"), F.avg("level").alias("mean_level_lead"),
        F.count_if(F.col("gold") > 0).alias("ahead_games"), F.count_if((F.col("gold") > 0) & F.col("win")).alias("ahead_wins"))


def map_presence(frames: DataFrame, participants: DataFrame) -> DataFrame:
    """Share of the time that each position of each side spent in each cell of each map."""
    alone = F.count("*").over(Window.partitionBy("match_id", "participant_id")) == 1
    known = (participants.withColumn("alone", alone)
             .where(F.col("alone") & F.col("ok") & F.col("participant_id").isNotNull() & F.col("team_id").isNotNull() & F.col("map_id").isNotNull()))
    matches = known.groupBy("match_id", "map_id").agg(
        F.map_from_entries(F.collect_list(F.struct("participant_id", F.struct("team_id", "team_position")))).alias("players"))
    places = F.arrays_zip(F.col("participants.participant_id").alias("id"), F.col("participants.x").alias("x"), F.col("participants.y").alias("y"))
    once = frames.select("match_id", "frame_ms", places.alias("places")).repartition("match_id").dropDuplicates(["match_id", "frame_ms"])
    samples = (once.join(matches, "match_id").select("map_id", "players", F.explode("places").alias("at"))
               .where("at.id IS NOT NULL AND at.x IS NOT NULL AND at.y IS NOT NULL")
               .select("map_id", F.try_element_at("players", F.col("at.id")).alias("player"), "at.x", "at.y").where("player IS NOT NULL"))
    cells = samples.groupBy("map_id", "player.team_id", "player.team_position", F.floor(F.col("x") / CELL).cast("int").alias("cell_x"),
                            F.floor(F.col("y") / CELL).cast("int").alias("cell_y")).agg(F.count("*").alias("samples"))
    everywhere = F.sum("samples").over(Window.partitionBy("map_id", "team_id", "team_position"))
    return cells.withColumn("share", F.col("samples") / everywhere)
