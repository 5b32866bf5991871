"""More jobs against plain-Python models on real and odd tables."""

import datetime as dt
import json
from collections import defaultdict

import pandas as pd
import pytest

from matchlens.plans import documents as docs_jobs
from matchlens.plans import requests as req
from matchlens.plans import warehouse as wh

from . import brute
from .test_documents_brute import _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _rows(spark, base):
    return brute.extract_match_fields(_pdf(spark, base, "match_documents"))


def test_label_and_default_jobs(spark, base):
    want = _rows(spark, base)
    docs = _pdf(spark, base, "match_documents")
    chosen = brute.chosen_docs(docs)
    # position state per (match, slot) from the raw document
    states = {}
    for mid, payload in chosen.items():
        j = brute.parse(payload)
        parts = brute.get(brute.get(j, "info"), "participants") if j is not brute.MISSING else None
        if isinstance(parts, list):
            for i, e in enumerate(parts):
                states[(mid, i + 1)] = (brute.get(e, "teamPosition"), brute.get(e, "championName"),
                                        brute.get(e, "puuid"))
    lanes = {(r.match_id, r.slot): r.lane_name for r in docs_jobs.label_lanes(spark, base).collect()}
    expect = {k: brute.lane(v[0]) for k, v in states.items()
              if v[0] is None or isinstance(v[0], str)}
    assert lanes == expect
    defaults = {(r.match_id, r.slot): (r.puuid, r.champion, r.team_position)
                for r in docs_jobs.default_null_fields(spark, base).collect()}
    expect = {}
    for k, (pos, champ, pu) in states.items():
        if pos is None or champ is None or pu is None:
            expect[k] = ("" if pu is None else (pu if isinstance(pu, str) else None),
                         "" if champ is None else (champ if isinstance(champ, str) else None),
                         "未知" if pos is None else (pos if isinstance(pos, str) else None))
    assert defaults == expect
    totals = {(r.match_id, r.slot): (r.total_cs, r.overflow) for r in docs_jobs.total_cs(spark, base).collect()}
    exp = {}
    for r in want.itertuples(index=False):
        if r.lane_cs is not None and r.jungle_cs is not None:
            s = int(r.lane_cs) + int(r.jungle_cs)
            exp[(r.match_id, r.slot)] = (s if s <= 2**31 - 1 else None, s > 2**31 - 1)
    assert totals == exp


def test_participant_anomalies_model(spark, base):
    got = {r.match_id: tuple(r)[1:] for r in docs_jobs.participant_anomalies(spark, base).collect()}
    want = {}
    for mid, payload in brute.chosen_docs(_pdf(spark, base, "match_documents")).items():
        j = brute.parse(payload)
        if j is brute.MISSING:
            continue
        info = brute.get(j, "info")
        parts, q = brute.get(info, "participants"), brute.as_int(brute.get(info, "queueId"))
        if not isinstance(parts, list) or q is None:
            continue
        expected = 16 if q == 1700 else 10
        nulls = sum(1 for e in parts if brute.get(e, "puuid") in (None, brute.MISSING))
        strings = [brute.get(e, "puuid") for e in parts if isinstance(brute.get(e, "puuid"), str)]
        rep = len(strings) - len(set(strings))
        if len(parts) != expected or nulls or rep:
            want[mid] = (q, expected, len(parts), nulls, rep)
    assert got == want


def _is_json(text):
    """Repeated keys are allowed."""
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_match_index_coverage_model(spark, base):
    idx = _pdf(spark, base, "match_index")
    docs = _pdf(spark, base, "match_documents")
    state = {}
    for r in docs.itertuples(index=False):
        s = state.setdefault(r.match_id, [False, False])
        if r.payload is not None:
            s[0] = True
            s[1] = s[1] or _is_json(r.payload)
    want = {}
    first = idx.groupby(["puuid", "match_id"]).agg(ms=("game_start_ms", "max"), t=("listed_at", "min")).reset_index()
    for pu, g in first.groupby("puuid"):
        c = dict(listed=0, usable=0, null_only=0, unlanded=0, bad_json=0, lag=None)
        for r in g.itertuples(index=False):
            c["listed"] += 1
            s = state.get(r.match_id)
            if s is None:
                c["unlanded"] += 1
            elif s[1]:
                c["usable"] += 1
            elif not s[0]:
                c["null_only"] += 1
            else:
                c["bad_json"] += 1
            lag = ((r.t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1) - r.ms) // 86400000
            c["lag"] = lag if c["lag"] is None else max(c["lag"], lag)
        want[pu] = (c["listed"], c["usable"], c["null_only"], c["unlanded"], c["bad_json"], c["lag"])
    got = {r.puuid: tuple(r)[1:] for r in req.match_index_coverage(spark, base).collect()}
    assert got == want


def test_unmatched_participants_and_pairs(spark, base):
    players = _pdf(spark, base, "players")
    rows = _rows(spark, base)
    docs = _pdf(spark, base, "match_documents")
    chosen = brute.chosen_docs(docs)
    on_roster = set(players["puuid"])
    keys = defaultdict(list)
    for p in players.itertuples(index=False):
        if p.game_name is not None and p.tag_line is not None:
            keys[(brute.name_key(p.game_name), brute.name_key(p.tag_line))].append(p.player_id)
    want = set()
    for mid, payload in chosen.items():
        j = brute.parse(payload)
        parts = brute.get(brute.get(j, "info"), "participants") if j is not brute.MISSING else None
        if not isinstance(parts, list):
            continue
        for i, e in enumerate(parts):
            pu, n, t = brute.get(e, "puuid"), brute.get(e, "riotIdGameName"), brute.get(e, "riotIdTagline")
            if isinstance(pu, str) and pu not in on_roster and isinstance(n, str) and isinstance(t, str):
                for pid in keys.get((brute.name_key(n), brute.name_key(t)), []):
                    want.add((mid, i + 1, pu, pid))
    got = {tuple(r) for r in docs_jobs.unmatched_participants(spark, base).collect()}
    assert got == want

    _, facts = brute.normalize(docs, players)
    side = {}
    for mid, payload in chosen.items():
        j = brute.parse(payload)
        parts = brute.get(brute.get(j, "info"), "participants") if j is not brute.MISSING else None
        if isinstance(parts, list):
            for e in parts:
                pu = brute.get(e, "puuid")
                if isinstance(pu, str) and (mid, pu) not in side:
                    team = brute.as_int(brute.get(e, "teamId"))
                    sub = brute.get(e, "playerSubteamId")
                    ok_sub = sub in (None, brute.MISSING) or brute.as_int(sub) is not None
                    side[(mid, pu)] = (team, brute.as_int(sub)) if team is not None and ok_sub else None
    pu_of = {p.player_id: p.puuid for p in players.itertuples(index=False)}
    by_match = defaultdict(list)
    for f in facts.itertuples(index=False):
        s = side.get((f.match_id, pu_of[f.player_id]))
        if s is not None:
            by_match[f.match_id].append((f.player_id, s, f.win))
    duo, h2h = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, 0])
    for fs in by_match.values():
        for a in fs:
            for b in fs:
                if a[0] < b[0]:
                    if a[1] == b[1]:
                        d = duo[(a[0], b[0])]
                        d[0] += 1
                        d[1] += int(a[2])
                    else:
                        h = h2h[(a[0], b[0])]
                        h[0] += 1
                        h[1] += int(a[2])
                        h[2] += int(b[2])
    got_duo = {(r.player_a, r.player_b): [r.games, r.wins] for r in wh.duo_synergy(spark, base).collect()}
    got_h2h = {(r.player_a, r.player_b): [r.games, r.a_wins, r.b_wins] for r in wh.head_to_head(spark, base).collect()}
    assert got_duo == dict(duo)
    assert got_h2h == dict(h2h)


def test_join_queue_definitions_and_restricted_deletes(spark, base):
    q = _pdf(spark, base, "queue_definitions")
    latest = {r.queue_id: (r.name, r.description) for r in q.sort_values("updated_at").itertuples(index=False)}
    matches, facts = brute.normalize(_pdf(spark, base, "match_documents"), _pdf(spark, base, "players"))
    got = {r.match_id: (r.queue_name, r.description, r.from_table) for r in docs_jobs.join_queue_definitions(spark, base).collect()}
    want = {m.match_id: (latest[m.queue_id][0], latest[m.queue_id][1], True) if m.queue_id in latest
            else (brute.queue(m.queue_id), None, False) for m in matches.itertuples(index=False)}
    assert got == want
    refs = {r.key: (r.parent, r.references, r.deletable) for r in wh.check_restricted_deletes(spark, base).collect()}
    per_player = facts.groupby("player_id").size().to_dict() if len(facts) else {}
    per_queue = matches.groupby("queue_id").size().to_dict()
    for p in _pdf(spark, base, "players").itertuples(index=False):
        n = per_player.get(p.player_id, 0)
        assert (str(p.player_id), "player", n, n == 0) in {(k, *v) for k, v in refs.items() if v[0] == "player"}
    for r in q.itertuples(index=False):
        n = per_queue.get(r.queue_id, 0)
        assert (str(r.queue_id), "queue", n, n == 0) in {(k, *v) for k, v in refs.items() if v[0] == "queue"}
    fk = {(r.relation, r.child_key): r.rows for r in wh.check_foreign_keys(spark, base).collect()}
    want_fk = {("match_queue", str(k)): v for k, v in per_queue.items() if k not in latest}
    assert fk == want_fk


def test_name_periods_with_one_hot_puuid(spark):
    from matchlens.operators import ordered
    # Made-up observations: one puuid with most rows and a rename every 250 rows.
    rows, t0 = [], dt.datetime(2025, 1, 1)
    for i in range(3000):
        name = f"name{(i // 250) % 3}"
        rows.append(("HOT", t0 + dt.timedelta(minutes=i), name, "tw2", name, "tw2"))
    for i in range(300):
        rows.append((f"P{i % 7}", t0 + dt.timedelta(hours=i), f"n{i // 50}", "x", f"N{i // 50}", "x"))
    obs = spark.createDataFrame(rows, "puuid string, observed_at timestamp_ntz, nk string, tk string, "
                                      "game_name string, tag_line string")
    got = {(r.puuid, r.observed_at) for r in ordered.name_periods(obs).collect()}
    want, prev = set(), {}
    for pu, t, nk, tk, _, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        if prev.get(pu) != (nk, tk):
            want.add((pu, t))
        prev[pu] = (nk, tk)
    assert got == want
