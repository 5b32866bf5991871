"""Matches and player facts as stored tables that follow the newest fetch of each match.

Documents can be imported in any order and in any batches. Each batch is parsed
once; of every match the newest usable fetch wins, whichever batch it came in,
and takes the place of all rows that an older one gave. Only the buckets that
hold matches of the batch are read and written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.bucket_store import DEFAULT_BUCKETS, BucketStore
from ..sources.tables import FACT_SCHEMA, MATCH_SCHEMA
from .documents import chosen_rows
from .warehouse import FACT_COLUMNS, MATCH_COLUMNS, Normalized, normalize_rows

TABLES = {
    "versions": T.StructType([T.StructField("match_id", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())]),
    "matches": MATCH_SCHEMA,
    "match_players": FACT_SCHEMA,
    "rejects": T.StructType([T.StructField("match_id", T.StringType()), T.StructField("player_id", T.LongType()), T.StructField("reason", T.StringType())]),
}


def match_store(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketStore:
    return BucketStore(spark, path, TABLES, buckets)


def import_documents(store: BucketStore, documents: DataFrame, players: DataFrame) -> None:
    """Merge a batch of fetched documents into the store.

    A fetch as new as the stored one counts as newer, so importing the same
    documents again changes nothing, or adds members who joined the roster
    since. Facts are parted by month.
    """
    rows = chosen_rows(documents).checkpoint()
    found = rows.select("match_id", "fetched_at").distinct()
    touched = [r.bucket for r in found.select(store.bucket_of("match_id").alias("bucket")).distinct().collect()]
    if not touched:
        return
    stored = {name: store.read(name, touched) for name in TABLES}
    known = stored["versions"].select("match_id", F.col("fetched_at").alias("known_at"))
    newer = found.join(known, "match_id", "left").where(
        F.col("known_at").isNull() | (F.col("fetched_at") >= F.col("known_at"))).select("match_id", "fetched_at").checkpoint()
    n = normalize_rows(rows.join(newer.select("match_id"), "match_id", "left_semi"), players)
    fresh = {"versions": newer, "matches": n.matches.select(*MATCH_COLUMNS), "match_players": n.facts.select(*FACT_COLUMNS), "rejects": n.rejects}
    merged = {name: stored[name].join(newer.select("match_id"), "match_id", "left_anti").select(*fresh[name].columns).unionByName(fresh[name])
              for name in TABLES}
    store.replace(merged, "match_id", touched, {"match_players": F.date_format("game_date", "yyyy-MM")})


def stored_tables(store: BucketStore) -> Normalized:
    return Normalized(store.read("matches"), store.read("match_players"), store.read("rejects"))
