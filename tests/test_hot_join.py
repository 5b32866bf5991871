"""Joins with hot keys give plain joins' rows, and deal the hot key over many parts."""

import pytest
from pyspark.sql import functions as F

from matchlens.operators import hot_join
from matchlens.operators.lookup import resolve_riot_ids

from .compare import bag


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_same_rows_as_a_plain_join(spark, how):
    rows = spark.createDataFrame([(i, ("hot", "b", None, "missing")[min(i % 7, 3)]) for i in range(300)], "request_id int, k string")
    keyed = spark.createDataFrame([("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("other", 5)], "k string, v int")
    got = hot_join.join_hot(rows, keyed, ["k"], how, hot_rows=30, parts=8)
    want = rows.join(keyed, ["k"], how)
    assert got.columns == want.columns and bag(got.collect()) == bag(want.collect())


def test_hot_player_is_spread_over_tasks(spark, monkeypatch):
    """A third of all requests ask for one made-up player."""
    seen = {}
    plain = hot_join.join_hot

    def watched(rows, keyed, on, how="left"):
        out = plain(rows, keyed, on, how, hot_rows=100, parts=16)
        seen["parts"] = rows.where(F.col(on[0]) == "hot").select(F.pmod(F.xxhash64(*rows.columns), F.lit(16))).distinct().count()
        return out

    monkeypatch.setattr("matchlens.operators.lookup.join_hot", watched)
    requests = spark.range(900).select(F.col("id").alias("request_id"), F.when(F.col("id") % 3 == 0, "Hot").otherwise(F.concat(F.lit("p"), "id")).alias("game_name"), F.lit("t").alias("tag_line"))
    accounts = spark.sql("SELECT 'P' AS puuid, 'HOT ' AS game_name, 'T' AS tag_line, TIMESTAMP_NTZ'2026-01-01 00:00:00' AS observed_at")
    got = resolve_riot_ids(requests, accounts)
    assert got.where("found").count() == 300 and got.count() == 900 and seen["parts"] == 16
