"""Facts over changed puuids, and savings of a match cache, against plain models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlens.operators.careers import with_earlier_puuids
from matchlens.operators.validation import validate_requests
from matchlens.plans import requests as req
from matchlens.plans import warehouse as wh
from matchlens.sources.tables import SCHEMAS

from . import brute
from .test_documents_brute import _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def persons(accounts):
    """Group of each puuid, by comparing all pairs of one name."""
    seen, group = {}, {}
    for r in accounts.itertuples(index=False):
        if r.game_name is not None and r.tag_line is not None:
            seen.setdefault(r.puuid, []).append((r.observed_at, brute.name_key(r.game_name), brute.name_key(r.tag_line)))
    starts, ends = {}, {}
    for p, rows in seen.items():
        group[p] = {p}
        for t, *key in rows:
            if t == min(rows)[0]:
                starts.setdefault(tuple(key), set()).add((t, p))
            if t == max(rows)[0]:
                ends.setdefault(tuple(key), set()).add((t, p))
    for key, later in starts.items():
        for t, q in later:
            for u, p in ends.get(key, ()):
                if t > u and group[p] is not group[q]:
                    group[p] |= group[q]
                    for x in group[p]:
                        group[x] = group[p]
    return group


def test_puuids_of_each_member(spark, base):
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{base}/{n}.parquet") for n in ("players", "accounts")}
    group = persons(_pdf(spark, base, "accounts"))
    got = {tuple(r) for r in with_earlier_puuids(t["players"], t["accounts"]).collect()}
    want = {(r.player_id, p) for r in _pdf(spark, base, "players").itertuples(index=False) if r.puuid is not None for p in group.get(r.puuid, {r.puuid})}
    assert got == want and len(got) > len(set(_pdf(spark, base, "players")["player_id"]))


def test_career_facts_extend_the_plain_ones(spark, sf):
    career, plain = wh.career_match_facts(spark, sf), wh.normalized(spark, sf).facts
    assert career.groupBy("match_id", "player_id").count().where("count > 1").isEmpty()
    assert plain.select("match_id", "player_id").exceptAll(career.select("match_id", "player_id")).isEmpty()
    assert career.count() > plain.count()


def test_cache_savings_model(spark, base):
    index, accounts = _pdf(spark, base, "match_index"), _pdf(spark, base, "accounts")
    requests = validate_requests(spark.read.schema(SCHEMAS["requests"]).parquet(f"{base}/requests.parquet")).where(
        F.col("valid") & F.col("kind").isin("match_document", "player_summaries")).drop("errors").withColumnRenamed("count", "n").toPandas().astype(object)
    requests = requests.where(requests.notna(), None).sort_values(["requested_at", "request_id"])
    starts = index.groupby(["puuid", "match_id"])["game_start_ms"].max().reset_index()
    listed = {p: sorted(zip(g["game_start_ms"], g["match_id"], strict=True), reverse=True) for p, g in starts.groupby("puuid")}
    known, fetched, days = {}, set(), {}
    for r in requests.itertuples(index=False):
        ids = [r.match_id]
        if r.kind == "player_summaries":
            key = (r.game_name, r.tag_line)
            if key not in known:
                known[key] = brute.resolve(*key, accounts)
            at = (r.requested_at - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1)
            ids = [m for ms, m in listed.get(known[key], []) if ms < at][:20 if r.n is None else int(r.n)]
        for m in ids:
            day = days.setdefault((r.requested_at + dt.timedelta(hours=8)).date(), [0, 0])
            day[0] += 1
            day[1] += m not in fetched
            fetched.add(m)
    got = {r.day: [r.needed, r.fetched] for r in req.match_cache_savings(spark, base).collect()}
    assert got == days
