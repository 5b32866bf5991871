"""Account and match-list lookups answered with joins against landed tables.

resolve_*: (name, tag) -> puuid and puuid -> Riot ID from observed accounts.
ranked_listings / recent_match_ids: each player's newest match ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import micros_from_utc
from ..functions.text import format_riot_id, name_key
from .hot_join import join_hot

# Largest page a valid match-list request can ask for; a literal bound lets the
# planner push a per-partition top-k below the shuffle (WindowGroupLimit).
MAX_PAGE = 50


def account_by_riot_id(accounts: DataFrame) -> DataFrame:
    """One row per (name key, tag key): the account observed last (ties: smallest puuid).

    A partial hash aggregate; repeated observations fold map-side.
    """
    return (
        accounts.where(F.col("game_name").isNotNull() & F.col("tag_line").isNotNull())
        .select(name_key(F.col("game_name")).alias("name_key"),
                name_key(F.col("tag_line")).alias("tag_key"),
                "puuid", (-micros_from_utc(F.col("observed_at"))).alias("_neg_ms"))
        .groupBy("name_key", "tag_key")
        .agg(F.min_by("puuid", F.struct("_neg_ms", "puuid")).alias("resolved_puuid"))
    )


def resolve_riot_ids(requests: DataFrame, accounts: DataFrame,
                     name_col: str = "game_name", tag_col: str = "tag_line") -> DataFrame:
    """Add resolved_puuid and found to each request row by its (name, tag) key.

    Left join on the key; null names or tags never match.
    """
    keys = account_by_riot_id(accounts)
    r = requests.withColumn("name_key", name_key(F.col(name_col))).withColumn(
        "tag_key", name_key(F.col(tag_col)))
    out = join_hot(r, keys, ["name_key", "tag_key"]).drop("name_key", "tag_key")
    return out.withColumn("found", F.col("resolved_puuid").isNotNull())


def account_by_puuid(accounts: DataFrame) -> DataFrame:
    """One row per puuid: the Riot ID observed last (ties: greatest name, tag; nulls lowest)."""
    order = F.struct(
        F.col("observed_at").alias("ms"),
        F.col("game_name").isNotNull().alias("n1"), F.col("game_name").alias("n2"),
        F.col("tag_line").isNotNull().alias("t1"), F.col("tag_line").alias("t2"))
    return (
        accounts.groupBy("puuid")
        .agg(F.max_by(F.struct("game_name", "tag_line"), order).alias("acct"))
        .select("puuid", format_riot_id(F.col("acct.game_name"), F.col("acct.tag_line")).alias("riot_id"))
    )


def resolve_puuids(requests: DataFrame, accounts: DataFrame, puuid_col: str = "puuid") -> DataFrame:
    """Add riot_id and found to each request row by its exact puuid."""
    out = join_hot(requests, account_by_puuid(accounts).withColumnRenamed("puuid", puuid_col), [puuid_col])
    return out.withColumn("found", F.col("riot_id").isNotNull())


def listed_matches(match_index: DataFrame) -> DataFrame:
    """Distinct (puuid, match_id) listings, each with its largest game_start_ms."""
    return match_index.groupBy("puuid", "match_id").agg(F.max("game_start_ms").alias("game_start_ms"))


def ranked_listings(match_index: DataFrame, max_rank: int, puuids: DataFrame | None = None) -> DataFrame:
    """Per puuid, its newest max_rank distinct match ids with rank 1..max_rank.

    Order: game_start_ms descending, then match_id descending as text. The
    de-duplication shuffles on (puuid, match_id), which spreads a hot puuid;
    the rank filter with a literal bound becomes a partial per-partition top-k
    before the puuid shuffle, so a hot puuid sends at most max_rank rows per
    partition.
    """
    if puuids is not None:
        match_index = join_hot(match_index, puuids.select("puuid").distinct(), ["puuid"], "left_semi")
    w = Window.partitionBy("puuid").orderBy(F.col("game_start_ms").desc(), F.col("match_id").desc())
    return (
        listed_matches(match_index)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(max_rank))
    )


def recent_match_ids(requests: DataFrame, match_index: DataFrame, max_rank: int, puuid_col: str = "puuid",
                     count_col: str = "effective_count", start: int = 0) -> DataFrame:
    """Ranks start+1 .. start+N of each request's puuid listing (N per request, max_rank at most)."""
    wanted = requests.select(F.col(puuid_col).alias("puuid")).where(F.col("puuid").isNotNull())
    ranked = ranked_listings(match_index, max_rank + start, wanted)
    r = requests.withColumnRenamed(puuid_col, "puuid") if puuid_col != "puuid" else requests
    j = join_hot(r, ranked, ["puuid"], "inner")
    return j.where((F.col("rank") > F.lit(start)) & (F.col("rank") <= F.col(count_col) + F.lit(start)))
