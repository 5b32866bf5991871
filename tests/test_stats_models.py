"""Fact and match statistics against pandas over the brute-force warehouse."""

import datetime as dt

import pandas as pd
import pytest

from matchlens.plans import documents as docs_jobs
from matchlens.plans import static
from matchlens.plans import warehouse as wh

from . import brute
from .test_documents_brute import _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _wh(spark, base):
    return brute.normalize(_pdf(spark, base, "match_documents"), _pdf(spark, base, "players"))


def _taipei(ts):
    return ts + dt.timedelta(hours=8)


def test_daily_activity_monthly_mix_and_gpm(spark, base):
    matches, facts = _wh(spark, base)
    got = {(r.player_id, r.day): (r.games, r.wins, r.first_start, r.last_start)
           for r in wh.player_daily_activity(spark, base).collect()}
    want = {}
    for f in facts.itertuples(index=False):
        k = (f.player_id, _taipei(f.game_date).date())
        g, w, a, b = want.get(k, (0, 0, f.game_date, f.game_date))
        want[k] = (g + 1, w + int(f.win), min(a, f.game_date), max(b, f.game_date))
    assert got == want

    mix = {(r.month, r.queue_id): (r.game_mode, r.matches, round(r.share, 9))
           for r in wh.queue_monthly_mix(spark, base).collect()}
    m = matches.assign(month=[_taipei(t).date().replace(day=1) for t in matches["game_date"]])
    per = m.groupby(["month", "queue_id"]).size()
    tot = m.groupby("month").size()
    want = {(mo, q): (brute.queue(q), n, round(n / tot[mo], 9)) for (mo, q), n in per.items()}
    assert mix == want

    gpm = {r.player_id: (r.games, round(r.gold_per_minute, 6), round(r.best, 6))
           for r in wh.gold_per_minute(spark, base).collect()}
    j = facts.merge(matches[["match_id", "game_duration"]], on="match_id")
    j = j[j["game_duration"].notna() & (j["game_duration"] != 0)]
    want = {}
    for pid, g in j.groupby("player_id"):
        gold = g["gold"].astype("float64")
        dur = g["game_duration"].astype("float64")
        want[pid] = (len(g), round(gold.sum() / (dur.sum() / 60), 6), round((gold / (dur / 60)).max(), 6))
    assert gpm == want


def test_position_and_duration_stats(spark, base):
    matches, facts = _wh(spark, base)
    got = {r.team_position: (r.games, r.wins) for r in wh.position_stats(spark, base).collect()}
    want = {}
    for f in facts.itertuples(index=False):
        g, w = want.get(f.team_position, (0, 0))
        want[f.team_position] = (g + 1, w + int(f.win))
    assert got == want

    got = {(r.queue_id, r.month): (r.matches, r.min_s, r.max_s, r.remakes, round(r.mean_s, 6))
           for r in wh.match_duration_stats(spark, base).collect()}
    rows = []
    for mid, payload in brute.chosen_docs(_pdf(spark, base, "match_documents")).items():
        j = brute.parse(payload)
        if j is brute.MISSING:
            continue
        info = brute.get(j, "info")
        q = brute.as_int(brute.get(info, "queueId"))
        ms = brute.as_int(brute.get(info, "gameStartTimestamp"), brute.INT64)
        d = brute.as_int(brute.get(info, "gameDuration"))
        if q is None or ms is None or d is None:
            continue
        month = _taipei(dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date().replace(day=1)
        rows.append((q, month, d))
    df = pd.DataFrame(rows, columns=["q", "month", "d"])
    want = {(q, mo): (len(g), int(g["d"].min()), int(g["d"].max()), int((g["d"] < 300).sum()),
                      round(g["d"].astype("float64").mean(), 6)) for (q, mo), g in df.groupby(["q", "month"])}
    assert got == want


def test_pick_participant_model(spark, base):
    docs = _pdf(spark, base, "match_documents")
    chosen = brute.chosen_docs(docs)
    idx = _pdf(spark, base, "match_index")[["puuid", "match_id"]].drop_duplicates()
    want = {}
    for r in idx.itertuples(index=False):
        if r.match_id not in chosen:
            continue
        m = brute.parsed_match(chosen[r.match_id])
        if m is None or m["parts"] is None:
            continue
        out = (None, "absent")
        for p in m["parts"]:
            if p["puuid_state"] == "invalid":
                out = (p["slot"], "malformed")
                break
            if p["puuid_state"] == "string" and p["puuid"] == r.puuid:
                out = (p["slot"], "found")
                break
        want[(r.puuid, r.match_id)] = out
    got = {(r.puuid, r.match_id): (r.slot, r.outcome) for r in docs_jobs.pick_participant(spark, base).collect()}
    assert got == want


def test_champion_stats_names(spark, base):
    rows = brute.extract_match_fields(_pdf(spark, base, "match_documents"))
    docs = brute.chosen_docs(_pdf(spark, base, "match_documents"))
    champ = {}
    for mid, payload in docs.items():
        j = brute.parse(payload)
        parts = brute.get(brute.get(j, "info"), "participants") if j is not brute.MISSING else None
        if isinstance(parts, list):
            for i, e in enumerate(parts):
                champ[(mid, i + 1)] = brute.as_int(brute.get(e, "championId"))
    games = {}
    for r in rows.itertuples(index=False):
        k = champ.get((r.match_id, r.slot))
        if r.ok and k is not None:
            g, w = games.get(k, (0, 0))
            games[k] = (g + 1, w + int(r.win))
    got = {r.champion_key: (r.games, r.wins) for r in static.champion_stats(spark, base).collect()}
    assert got == games
