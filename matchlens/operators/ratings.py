"""Skill ratings that all matches of a period update at once.

A match changes ratings by how surprising its result was, judged by the ratings
from before the period. So the matches of a period need no order and are rated
together, spread over all tasks; only the periods follow one another. Each period
reads the table that the one before it wrote, and passes on the ratings of those
who pause but play again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import local_date, utc_from_ms

START = 1500.0
SCALE = 400.0          # a lead of this many points means odds of ten to one
MOST_A_MATCH = 32.0    # points at stake in one match
MOST_A_PERIOD = 700.0  # points at stake in all matches of a player in one period

# games is null where a rating is only passed on.
RATINGS = T.StructType([
    T.StructField("puuid", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("games", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("next_period", T.DateType()),
])


def decided_matches(participants: DataFrame) -> DataFrame:
    """Matches of five known players against five others that one side won.

    Takes documents.participant_rows; returns match_id, game_start_ms, queue_id,
    blue_won (team 100) and players, an array of (participant_id, puuid, blue, won).
    """
    blue = F.col("team_id") == 100
    player = F.struct("participant_id", "puuid", blue.alias("blue"), F.col("win").alias("won"))
    sides = participants.where(F.col("game_start_ms").isNotNull()).groupBy("match_id", "game_start_ms", "queue_id").agg(
        F.count("*").alias("n"), F.size(F.collect_set("puuid")).alias("puuids"), F.count("win").alias("results"),
        F.count_if(blue).alias("blues"), F.count_if(F.col("team_id") == 200).alias("reds"),
        F.count_if(F.col("win")).alias("winners"), F.count_if(F.col("win") & blue).alias("blue_winners"),
        F.collect_list(player).alias("players"))
    return sides.where("n = 10 AND puuids = 10 AND results = 10 AND blues = 5 AND reds = 5 "
                       "AND winners = 5 AND blue_winners IN (0, 5)").select(
        "match_id", "game_start_ms", "queue_id", (F.col("blue_winners") == 5).alias("blue_won"), "players")


def games_by_period(matches: DataFrame, period: str) -> DataFrame:
    """One row per player of each match, with the first local date of the match's week or day."""
    if period not in ("week", "day"):
        raise ValueError(f"period must be 'week' or 'day', not {period!r}")
    day = local_date(utc_from_ms(F.col("game_start_ms")))
    start = F.trunc(day, "week") if period == "week" else day
    return (matches.select("match_id", start.alias("period_start"), F.explode("players").alias("p"))
            .where(F.col("period_start").isNotNull())
            .select("match_id", "period_start", "p.puuid", "p.won"))


def with_turns(games: DataFrame) -> DataFrame:
    """Add how many games the player has in the period, and the next period in which they play."""
    turns = games.groupBy("puuid", "period_start").agg(F.count("*").alias("games"))
    turns = turns.withColumn("next_period", F.expr("lead(period_start) OVER (PARTITION BY puuid ORDER BY period_start)"))
    return games.join(turns, ["puuid", "period_start"])


def rate_games(games: DataFrame, earlier: DataFrame) -> DataFrame:
    """New ratings after the games of one period (see with_turns), from earlier ones (puuid, rating)."""
    rating = F.coalesce("rating", F.lit(START))
    player = F.struct("puuid", "won", rating.alias("rating"), "games", "next_period")
    # Ratings are joined where they lie: a broadcast in each period would take them all through the driver again and again.
    matches = games.join(earlier.hint("merge"), "puuid", "left").groupBy("match_id").agg(
        F.avg(F.when(F.col("won"), rating)).alias("winners"), F.avg(F.when(~F.col("won"), rating)).alias("losers"),
        F.collect_list(player).alias("players"))
    surprise = 1 - 1 / (1 + F.pow(F.lit(10.0), (F.col("losers") - F.col("winners")) / SCALE))
    players = matches.select(surprise.alias("surprise"), F.explode("players").alias("p")).select("surprise", "p.*")
    stake = F.least(F.lit(MOST_A_MATCH), MOST_A_PERIOD / F.col("games"))
    gained = F.sum(F.when(F.col("won"), F.col("surprise")).otherwise(-F.col("surprise")))
    return players.groupBy("puuid", "rating", "games", "next_period").agg(gained.alias("gained")).select(
        "puuid", "games", (F.col("rating") + stake * F.col("gained")).alias("rating"), "next_period")


def ratings_by_period(games: DataFrame, path: str) -> DataFrame:
    """Rating of each player after each period with a game (see games_by_period).

    Works below path, a new folder that all executors share. The driver holds
    only the dates of the periods.
    """
    spark = games.sparkSession
    games = with_turns(games)
    games.hint("rebalance", "period_start").write.partitionBy("period_start").parquet(f"{path}/games")
    stored = spark.read.schema(games.schema).parquet(f"{path}/games")
    periods = [r.period_start for r in stored.select("period_start").distinct().orderBy("period_start").collect()]
    one_period = games.drop("period_start").schema
    known, tables = spark.createDataFrame([], RATINGS), []
    for start in periods:
        now = spark.read.schema(one_period).parquet(f"{path}/games/period_start={start}")
        due = known.where(F.col("next_period") == F.lit(start)).select("puuid", "rating")
        after = rate_games(now, due).withColumn("period_start", F.lit(start))
        pausing = known.where(F.col("next_period") > F.lit(start)).withColumn("games", F.lit(None).cast("long"))
        tables.append(f"{path}/ratings-{start}")
        after.unionByName(pausing).write.parquet(tables[-1])
        known = spark.read.schema(RATINGS).parquet(tables[-1])
    if tables:
        known = spark.read.schema(RATINGS).parquet(*tables)
    return known.where(F.col("games").isNotNull()).drop("next_period")
