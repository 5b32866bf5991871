"""What a cache of match documents would save, replayed over past requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import local_date, micros_from_utc
from .hot_join import join_hot
from .lookup import listed_matches


def listed_at_the_time(requests: DataFrame, match_index: DataFrame) -> DataFrame:
    """requests: (request_id, requested_at, puuid, effective_count). The newest ids that each would have got at its own time.

    A player's matches are numbered once, by start. One running count over
    starts and requests tells how many had begun at each request, and so the
    numbers that it needs; no request meets the player's whole history.
    """
    wanted = requests.select("puuid").distinct()
    by_start = Window.partitionBy("puuid").orderBy("game_start_ms", "match_id")
    numbered = join_hot(listed_matches(match_index), wanted, ["puuid"], "left_semi").withColumn("number", F.row_number().over(by_start)).checkpoint()
    starts = numbered.select("puuid", (F.col("game_start_ms") * 1000).alias("at"), F.lit(1).alias("starts"))
    times = requests.select("puuid", micros_from_utc(F.col("requested_at")).alias("at")).distinct()
    # A match that starts at the very moment of a request comes after it.
    along = Window.partitionBy("puuid").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, 0)
    begun = (starts.unionByName(times.withColumn("starts", F.lit(0))).withColumn("begun", F.sum("starts").over(along))
             .where("starts = 0").select("puuid", "at", "begun"))
    asked = join_hot(requests.withColumn("at", micros_from_utc(F.col("requested_at"))), begun, ["puuid", "at"], "inner").where("begun > 0")
    first = F.greatest(F.col("begun") - F.col("effective_count") + 1, F.lit(1))
    needs = asked.select("request_id", "requested_at", "puuid", F.explode(F.sequence(first.cast("int"), F.col("begun").cast("int"))).alias("number"))
    return join_hot(needs, numbered.select("puuid", "number", "match_id"), ["puuid", "number"], "inner").select("request_id", "requested_at", "match_id")


def savings_by_day(needs: DataFrame) -> DataFrame:
    """needs: (request_id, requested_at, match_id). Per Taipei day: ids needed, ids that no earlier request had fetched, and the share saved."""
    day = local_date(F.col("requested_at")).alias("day")
    first = needs.groupBy("match_id").agg(F.min(F.struct("requested_at", "request_id")).alias("by")).select("by.requested_at")
    counts = needs.select(day, F.lit(0).alias("first")).unionByName(first.select(day, F.lit(1).alias("first")))
    return counts.groupBy("day").agg(F.count_if(F.col("first") == 0).alias("needed"), F.sum("first").alias("fetched")).select(
        "day", "needed", "fetched", (1 - F.col("fetched") / F.col("needed")).alias("saved_share"))
