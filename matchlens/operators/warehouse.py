"""Normalise landed match documents into a matches table and a per-player fact table.

Facts exist only for roster members (the fact table references players).
The participants of every accepted match are exploded once and joined to the
roster by exact puuid; the roster is a small dimension, which adaptive
execution broadcasts when its size allows. The first element per
(match, player) wins, and the aggregate that picks it reuses the match_id
partitioning of the document de-duplication, so it adds no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import utc_from_ms
from . import documents as D

FACT_COLUMNS = ["match_id", "player_id", "champion_id", "kills", "deaths", "assists", "win",
                "team_position", "lane_cs", "jungle_cs", "gold", "game_date"]
MATCH_COLUMNS = ["match_id", "queue_id", "game_date", "game_duration"]


@dataclass
class Normalized:
    matches: DataFrame
    facts: DataFrame        # FACT_COLUMNS plus puuid, participant_id and side columns (team_id, subteam_id, side_ok)
    rejects: DataFrame      # match_id, player_id (null for whole documents), reason


def normalize(documents: DataFrame, players: DataFrame) -> Normalized:
    return normalize_rows(D.chosen_rows(documents), players)


def normalize_rows(rows: DataFrame, players: DataFrame) -> Normalized:
    """The same from the chosen fetch's rows (see documents.chosen_rows)."""
    accepted_flag = (F.col("parsed") & F.col("game_start_ms").isNotNull()
                     & F.col("queue_id").isNotNull())
    # One row per match: the element in slot 1, or the single row of a
    # document without participants.
    per_match = rows.where(F.col("slot").isNull() | (F.col("slot") == 1))
    matches = per_match.where(accepted_flag).select(
        "match_id", "queue_id", utc_from_ms(F.col("game_start_ms")).alias("game_date"), "game_duration")
    doc_rejects = per_match.where(~accepted_flag).select(
        "match_id", F.lit(None).cast("long").alias("player_id"),
        F.when(~F.col("parsed"), "unreadable_document").otherwise("missing_match_fields").alias("reason"))

    fields = ["slot", "puuid", "champion", "champion_state", "team_position", "position_state",
              "kills", "deaths", "assists", "win", "lane_cs", "jungle_cs", "gold", "champion_id",
              "team_id", "subteam_id", "subteam_state", "participant_id"]
    elems = (rows.where(accepted_flag & F.col("slot").isNotNull() & (F.col("puuid_state") == "string"))
             .select("match_id", "game_start_ms", "puuid", F.struct(*fields).alias("p")))
    roster = players.where(F.col("puuid").isNotNull()).select("player_id", "puuid")
    hits = elems.join(roster, "puuid", "inner")
    first = hits.groupBy("match_id", "player_id").agg(
        F.min_by(F.struct("game_start_ms", "p"), F.col("p.slot")).alias("h"))
    p = F.col("h.p")
    ok = D.fields_ok(p)
    facts = first.where(ok).select(
        "match_id", "player_id",
        p["champion_id"].alias("champion_id"), p["kills"].alias("kills"),
        p["deaths"].alias("deaths"), p["assists"].alias("assists"), p["win"].alias("win"),
        p["team_position"].alias("team_position"), p["lane_cs"].alias("lane_cs"),
        p["jungle_cs"].alias("jungle_cs"), p["gold"].alias("gold"),
        utc_from_ms(F.col("h.game_start_ms")).alias("game_date"), p["puuid"].alias("puuid"),
        p["participant_id"].alias("participant_id"),
        p["team_id"].alias("team_id"), p["subteam_id"].alias("subteam_id"),
        (p["team_id"].isNotNull()
         & (p["subteam_id"].isNotNull() | p["subteam_state"].isin("null", "missing"))).alias("side_ok"),
    )
    part_rejects = first.where(~ok).select("match_id", "player_id",
                                           F.lit("participant_not_ok").alias("reason"))
    return Normalized(matches, facts, doc_rejects.unionByName(part_rejects))


def side(facts: DataFrame) -> DataFrame:
    """Facts with a usable side: an integer teamId, refined by playerSubteamId when
    present (an absent or null sub-team leaves the team as the side; a sub-team
    that is not a 32-bit integer makes the side unusable)."""
    return facts.where(F.col("side_ok")).withColumn(
        "side", F.concat_ws(":", F.col("team_id").cast("string"),
                            F.coalesce(F.col("subteam_id").cast("string"), F.lit(""))))
