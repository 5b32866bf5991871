"""Ratings by period and statistics over timeline frames, against plain models."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchlens.operators import frames as FR
from matchlens.operators import ratings as R
from matchlens.plans import timelines
from matchlens.sources.tables import SCHEMAS

from . import brute
from .test_documents_brute import _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def documents(spark, base):
    """match_id -> info, queue, start and the participants with ids and teams."""
    out = {}
    for mid, payload in brute.chosen_docs(_pdf(spark, base, "match_documents")).items():
        info = brute.get(brute.parse(payload), "info")
        m = brute.parsed_match(payload)
        if m is None or not m["parts"]:
            continue
        for p, e in zip(m["parts"], brute.get(info, "participants")):
            p["id"], p["team"] = brute.as_int(brute.get(e, "participantId")), brute.as_int(brute.get(e, "teamId"))
        out[mid] = m | {"map_id": brute.as_int(brute.get(info, "mapId"))}
    return out


def decided(docs):
    for mid, m in docs.items():
        parts = m["parts"]
        if (m["game_start_ms"] is not None and len(parts) == 10 and len({p["puuid"] for p in parts} - {None}) == 10
                and Counter(p["team"] for p in parts) == {100: 5, 200: 5}
                and {(p["team"], p["win"]) for p in parts} in ({(100, True), (200, False)}, {(100, False), (200, True)})):
            yield mid, m


def frames(spark, base):
    """match_id -> {frame_ms: entries}, repeated rows once."""
    out = defaultdict(dict)
    for r in spark.read.schema(SCHEMAS["timeline_frames"]).parquet(f"{base}/timeline_frames.parquet").collect():
        out[r.match_id][r.frame_ms] = r.participants or []
    return out


def model_ratings(docs, period):
    weeks = defaultdict(list)
    for _, m in decided(docs):
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m["game_start_ms"], hours=8)).date()
        weeks[day - dt.timedelta(days=day.weekday() if period == "week" else 0)].append(m["parts"])
    rating, out = defaultdict(lambda: 1500.0), {}
    for start in sorted(weeks):
        gained, games = defaultdict(float), Counter()
        for parts in weeks[start]:
            own = {t: sum(rating[p["puuid"]] for p in parts if p["team"] == t) / 5 for t in (100, 200)}
            for p in parts:
                expected = 1 / (1 + 10 ** ((own[300 - p["team"]] - own[p["team"]]) / 400))
                gained[p["puuid"]] += p["win"] - expected
                games[p["puuid"]] += 1
        for p, n in games.items():
            rating[p] += min(32, 700 / n) * gained[p]
            out[p, start] = (n, rating[p])
    return out


def test_ratings_by_week(spark, odd):
    want = model_ratings(documents(spark, odd), "week")
    rows = timelines.player_ratings_by_period(spark, odd).collect()
    got = {(r.puuid, r.period_start): (r.games, r.rating) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and len(got) > 100
    assert all(got[k][0] == n and got[k][1] == pytest.approx(x, abs=1e-7) for k, (n, x) in want.items())


def test_ratings_of_busy_and_pausing_players(spark, tmp_path):
    """Made-up games: one player wins 30 in a week, pauses, and loses one later."""
    early, late = dt.date(2024, 1, 1), dt.date(2024, 3, 4)
    rows = [(f"m{i}", early, p, p == "busy") for i in range(30) for p in ("busy", f"other{i}")]
    rows += [("m30", dt.date(2024, 1, 15), "other0", True), ("m30", dt.date(2024, 1, 15), "other1", False)]
    rows += [("m31", late, "busy", False), ("m31", late, "other0", True)]
    games = spark.createDataFrame(rows, "match_id string, period_start date, puuid string, won boolean")
    got = {(r.puuid, r.period_start): r.rating for r in R.ratings_by_period(games, str(tmp_path / "ratings")).collect()}
    assert got["busy", early] == pytest.approx(1500 + 700 / 30 * 30 * 0.5)
    assert got["other0", early] == pytest.approx(1484) and got["other0", dt.date(2024, 1, 15)] == pytest.approx(1500)
    surprise = 1 - 1 / (1 + 10 ** (350 / 400))
    assert got["busy", late] == pytest.approx(1850 - 32 * surprise) and got["other0", late] == pytest.approx(1500 + 32 * surprise)


def test_no_games_give_no_ratings(spark, tmp_path):
    games = spark.createDataFrame([], "match_id string, period_start date, puuid string, won boolean")
    none = R.ratings_by_period(games, str(tmp_path / "ratings"))
    assert none.isEmpty() and none.columns == ["puuid", "period_start", "games", "rating"]
    with pytest.raises(ValueError):
        R.games_by_period(games, "month")


def test_gold_leads(spark, base):
    seen, want = frames(spark, base), defaultdict(lambda: [0, 0])
    for mid, m in decided(documents(spark, base)):
        team = {p["id"]: p["team"] for p in m["parts"]}
        if m["queue_id"] is None or set(team) != set(range(1, 11)):
            continue
        blue_won = any(p["win"] and p["team"] == 100 for p in m["parts"])
        first = {}
        for ms in sorted(seen.get(mid, {})):
            first.setdefault(ms // 60000, seen[mid][ms])
        for minute, entries in first.items():
            gold = [(e.participant_id, e.total_gold) for e in entries if e.participant_id in team]
            if sorted(i for i, _ in gold) != list(range(1, 11)) or any(g is None for _, g in gold):
                continue
            lead = sum(g if team[i] == 100 else -g for i, g in gold)
            if lead:
                cell = want[m["queue_id"], minute, abs(lead) // 1000]
                cell[0] += 1
                cell[1] += (lead > 0) == blue_won
    got = {(r.queue_id, r.minute, r.lead_k): [r.games, r.leader_wins] for r in timelines.gold_lead_win_rates(spark, base).collect()}
    assert got == want and len(got) > 50


def test_lane_leads(spark, base):
    docs, seen, want = documents(spark, base), frames(spark, base), defaultdict(list)
    _, facts = brute.normalize(_pdf(spark, base, "match_documents"), _pdf(spark, base, "players"))
    puuids = dict(_pdf(spark, base, "players")[["player_id", "puuid"]].itertuples(index=False))
    for f in facts.itertuples(index=False):
        parts = docs[f.match_id]["parts"]
        own = next(p for p in parts if p["puuid"] == puuids[f.player_id])
        rivals = [p for p in parts if own["team_position"] and p["team_position"] == own["team_position"]
                  and None not in (p["team"], own["team"]) and p["team"] != own["team"]]
        at = [ms for ms in seen.get(f.match_id, {}) if ms // 60000 == 15]
        if len(rivals) != 1 or not at:
            continue
        a, b = ([e for e in seen[f.match_id][min(at)] if p["id"] is not None and e.participant_id == p["id"]] for p in (own, rivals[0]))
        if len(a) == len(b) == 1 and None not in (a[0].total_gold, b[0].total_gold, a[0].level, b[0].level):
            want[f.player_id, own["team_position"]].append((a[0].total_gold - b[0].total_gold, a[0].level - b[0].level, own["win"]))
    got = {(r.player_id, r.team_position): tuple(r)[2:] for r in timelines.lane_opponent_leads(spark, base).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for k, v in want.items():
        n = len(v)
        assert got[k] == (n, pytest.approx(sum(x[0] for x in v) / n), pytest.approx(sum(x[1] for x in v) / n),
                          sum(x[0] > 0 for x in v), sum(x[0] > 0 and x[2] for x in v))


def test_map_presence(spark, base):
    seen, want = frames(spark, base), Counter()
    for mid, m in documents(spark, base).items():
        ids = Counter(p["id"] for p in m["parts"])
        players = {p["id"]: (m["map_id"], p["team"], p["team_position"]) for p in m["parts"]
                   if p["fields_ok"] and None not in (m["game_start_ms"], m["queue_id"], m["map_id"], p["id"], p["team"]) and ids[p["id"]] == 1}
        for entries in seen.get(mid, {}).values():
            want.update((*players[e.participant_id], e.x // 1000, e.y // 1000)
                        for e in entries if e.participant_id in players and None not in (e.x, e.y))
    rows = timelines.map_presence(spark, base).collect()
    assert {tuple(r)[:5]: r.samples for r in rows} == want and len(want) > 100
    shares = defaultdict(float)
    for r in rows:
        shares[tuple(r)[:3]] += r.share
    assert all(s == pytest.approx(1) for s in shares.values())


def test_odd_frames(spark):
    """Made-up frames: missing and repeated players, lost gold, a bad first frame of a minute."""
    def entries(ids, gold=500):
        return [(i, gold, 3, 10, 20) for i in ids]
    ten = range(1, 11)
    rows = [("a", 1, entries(ten)), ("a", 1, entries(ten)), ("a", 60_001, entries([*ten, 10])), ("a", 60_002, entries(ten)),
            ("a", 120_000, entries(range(1, 10))), ("a", 180_000, entries(ten, None)), ("a", 240_000, None), ("a", 300_000, []),
            ("a", 360_000, entries([*ten, 11])), ("b", 0, entries([*ten][::-1]))]
    table = spark.createDataFrame(rows, SCHEMAS["timeline_frames"])
    got = {(r.match_id, r.minute): r.golds for r in FR.gold_by_minute(table).collect()}
    assert got == {("a", 0): [500] * 10, ("a", 6): [500] * 10, ("b", 0): [500] * 10}
    assert FR.first_frame_of_minute(table, 1).where(F.size("ids") == 11).count() == 1
    assert FR.gold_by_minute(table.limit(0)).isEmpty()


def test_earlier_ratings_are_not_broadcast(spark):
    """Every period joins them, so all of them would pass through the driver each time."""
    games = spark.createDataFrame([], "match_id string, puuid string, won boolean, games long, next_period date")
    earlier = spark.range(1).selectExpr("string(id) AS puuid", "1500D AS rating")
    plan = R.rate_games(games, earlier)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
