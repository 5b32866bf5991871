"""Jobs over ratings and over the course of matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents as D
from ..operators import frames as FR
from ..operators.ratings import decided_matches, games_by_period, ratings_by_period
from ..operators.warehouse import normalize_rows
from ..session import new_work_path
from ..sources.tables import Tables


def player_ratings_by_period(spark: SparkSession, base_dir: str, period: str = "week") -> DataFrame:
    """Skill rating of every player after each week or day in which they played."""
    matches = decided_matches(D.participant_rows(Tables(spark, base_dir).match_documents))
    return ratings_by_period(games_by_period(matches, period), new_work_path(spark, "ratings"))


def gold_lead_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the side that leads in gold goes on to win, to judge how much a lead is worth."""
    t = Tables(spark, base_dir)
    return FR.gold_lead_win_rates(t.timeline_frames, decided_matches(D.participant_rows(t.match_documents)))


def lane_opponent_leads(spark: SparkSession, base_dir: str, minute: int = 15) -> DataFrame:
    """How far roster members are ahead of their direct opponent at a minute, and what they make of it."""
    t = Tables(spark, base_dir)
    rows = D.chosen_rows(t.match_documents).checkpoint()  # read twice below
    facts = FR.lane_opponents(normalize_rows(rows, t.players).facts, rows)
    return FR.lane_leads(facts, FR.first_frame_of_minute(t.timeline_frames, minute))


def map_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each position of each side spends its time on the map, as grid counts for heat maps."""
    t = Tables(spark, base_dir)
    return FR.map_presence(t.timeline_frames, D.participant_rows(t.match_documents))
