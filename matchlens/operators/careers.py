"""The puuids that one person has had, told by names that pass from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key
from .components import connected_components
from .hot_join import join_hot


def successions(accounts: DataFrame) -> DataFrame:
    """(src, dst): links that group puuids into persons.

    A puuid goes on where another one ended if it was first seen, later, under
    the name that the other was last seen under. Of one name, every later start
    links to the earliest end, and every earlier end to the latest start. This
    groups the same puuids as all pairs would, with no more links than ends.
    """
    seen = accounts.where(F.col("game_name").isNotNull() & F.col("tag_line").isNotNull()).select(
        "puuid", "observed_at", name_key(F.col("game_name")).alias("nk"), name_key(F.col("tag_line")).alias("tk")).distinct()
    span = seen.groupBy("puuid").agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    ends = seen.join(span, "puuid").select(
        "puuid", "nk", "tk", F.when(F.col("observed_at") == F.col("first"), F.col("first")).alias("start"),
        F.when(F.col("observed_at") == F.col("last"), F.col("last")).alias("end")).where("start is not null or end is not null").checkpoint()
    outer = ends.groupBy("nk", "tk").agg(
        F.min(F.when(F.col("end").isNotNull(), F.struct("end", "puuid"))).alias("earliest"),
        F.max(F.when(F.col("start").isNotNull(), F.struct("start", "puuid"))).alias("latest"))
    both = join_hot(ends, outer, ["nk", "tk"], "inner")
    return (both.where(F.col("start") > F.col("earliest.end")).select(F.col("puuid").alias("src"), F.col("earliest.puuid").alias("dst"))
            .union(both.where(F.col("end") < F.col("latest.start")).select("puuid", "latest.puuid")))


def with_earlier_puuids(players: DataFrame, accounts: DataFrame) -> DataFrame:
    """(player_id, puuid): the stored puuid of each member, and all others of that person."""
    persons = connected_components(successions(accounts))
    own = players.where(F.col("puuid").isNotNull()).select("player_id", "puuid")
    theirs = own.join(persons, own.puuid == persons.node).select("player_id", "component")
    return own.union(theirs.join(persons, "component").select("player_id", "node")).distinct()
