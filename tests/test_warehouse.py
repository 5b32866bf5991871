"""Warehouse facts against the brute-force model; statistics against plain pandas."""

import pandas as pd
import pytest

from matchlens.operators import facts as FX
from matchlens.operators.warehouse import FACT_COLUMNS, MATCH_COLUMNS, normalize
from matchlens.plans import warehouse as wh
from matchlens.sources.tables import SCHEMAS

from . import brute
from .test_documents_brute import _norm, _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _tables(spark, base):
    return {n: spark.read.schema(SCHEMAS[n]).parquet(f"{base}/{n}.parquet")
            for n in ("match_documents", "players")}


def test_normalize_matches_model(spark, base):
    t = _tables(spark, base)
    n = normalize(t["match_documents"], t["players"])
    want_m, want_f = brute.normalize(_pdf(spark, base, "match_documents"), _pdf(spark, base, "players"))
    got_f = _norm(n.facts.select(*FACT_COLUMNS).toPandas(), ["match_id", "player_id"])
    got_m = _norm(n.matches.select(*MATCH_COLUMNS).toPandas(), ["match_id"])
    want_f = _norm(want_f[FACT_COLUMNS], ["match_id", "player_id"])
    want_m = _norm(want_m[MATCH_COLUMNS], ["match_id"])
    for got, want in ((got_f, want_f), (got_m, want_m)):
        assert len(got) == len(want)
        for c in got.columns:
            assert [str(x) for x in got[c]] == [str(x) for x in want[c]], c


def test_reimport_adds_nothing(spark, sf, tmp_path):
    t = _tables(spark, sf)
    store = str(tmp_path / "store")
    first = wh.import_matches(spark, t["match_documents"], t["players"], store).facts.count()
    again = wh.import_matches(spark, t["match_documents"], t["players"], store)
    assert again.facts.count() == first
    assert again.facts.groupBy("match_id", "player_id").count().where("count > 1").count() == 0


def _facts(spark, base):
    t = _tables(spark, base)
    n = normalize(t["match_documents"], t["players"])
    return n, n.facts.toPandas()


def test_player_stats_and_streaks(spark, base):
    n, f = _facts(spark, base)
    stats = {r.player_id: r for r in FX.player_stats(n.facts).collect()}
    streaks = {r.player_id: r for r in FX.win_streaks(n.facts).collect()}
    for pid, g in f.groupby("player_id"):
        s = stats[pid]
        assert s.games == len(g) and s.wins == int(g["win"].sum())
        kda = (g["kills"].astype("int64").sum() + g["assists"].astype("int64").sum()) / max(g["deaths"].astype("int64").sum(), 1)
        assert s.kda == pytest.approx(kda)
        assert s.mean_cs == pytest.approx((g["lane_cs"].astype("int64") + g["jungle_cs"].astype("int64")).mean())
        seq = list(g.sort_values(["game_date", "match_id"])["win"])
        runs = []
        for w in seq:
            if runs and runs[-1][0] == w:
                runs[-1][1] += 1
            else:
                runs.append([w, 1])
        st = streaks[pid]
        assert st.longest_win == max([n for w, n in runs if w] or [0])
        assert st.longest_loss == max([n for w, n in runs if not w] or [0])
        assert st.current == (runs[-1][1] if runs[-1][0] else -runs[-1][1])


def test_play_sessions_and_recent_facts(spark, base):
    n, f = _facts(spark, base)
    sessions = FX.play_sessions(n.facts, 7200).toPandas()
    gap = pd.Timedelta(hours=2)
    want = 0
    for _, g in f.groupby("player_id"):
        d = sorted(g["game_date"])
        want += 1 + sum(1 for a, b in zip(d, d[1:]) if b - a > gap)
    assert len(sessions) == want
    assert sessions["games"].sum() == len(f)
    recent = FX.recent_facts(n.facts, 10).toPandas()
    for pid, g in f.groupby("player_id"):
        top = g.sort_values(["game_date", "match_id"], ascending=False).head(10)
        got = recent[recent.player_id == pid].sort_values("rank")
        assert list(got["match_id"]) == list(top["match_id"])


def test_rank_players_ties_share_rank(spark, base):
    n, _ = _facts(spark, base)
    r = FX.rank_players(n.facts).toPandas()
    r["group"] = r["team_position"].map(lambda x: "null" if x is None else "value:" + x)
    for _, g in r.groupby("group"):
        for row in g.itertuples(index=False):
            assert row.rank == 1 + int((g["win_rate"] > row.win_rate).sum())


def test_range_split_streaks_and_sessions_equal_windows(spark, base):
    from matchlens.operators import ordered
    n, _ = _facts(spark, base)
    for fast, ref in ((ordered.win_streaks(n.facts), FX.win_streaks(n.facts)),
                      (ordered.play_sessions(n.facts, 7200), FX.play_sessions(n.facts, 7200))):
        cols = ref.columns
        assert sorted(map(tuple, fast.select(*cols).collect())) == sorted(map(tuple, ref.collect()))


def test_range_split_handles_one_hot_player(spark):
    import datetime as dt
    from matchlens.operators import ordered
    # Made-up facts: one player with most rows, so its history spans many partitions.
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for i in range(3000):
        gap = dt.timedelta(hours=3) if i % 7 == 0 else dt.timedelta(minutes=40)
        t0 = t0 + gap
        rows.append((1, t0, f"M_{i:05d}", (i // 5) % 3 != 0))
    for i in range(200):
        rows.append((2 + i % 4, dt.datetime(2025, 6, 1) + dt.timedelta(hours=i), f"N_{i:05d}", i % 2 == 0))
    f = spark.createDataFrame(rows, "player_id long, game_date timestamp_ntz, match_id string, win boolean")
    for fast, ref in ((ordered.win_streaks(f), FX.win_streaks(f)),
                      (ordered.play_sessions(f, 7200), FX.play_sessions(f, 7200))):
        assert sorted(map(tuple, fast.select(*ref.columns).collect())) == sorted(map(tuple, ref.collect()))


def test_ordered_scans_make_their_facts_once(spark):
    """Facts can be costly to make, as when they are parsed from documents."""
    from matchlens.operators import ordered
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            made.add(len(b))
            yield b

    fields = "player_id long, game_date timestamp_ntz, match_id string, win boolean"
    rows = spark.range(500).selectExpr("id % 7 AS player_id", "timestamp_ntz'2025-01-01' AS game_date", "string(id) AS match_id", "id % 3 = 0 AS win")
    assert len(ordered.win_streaks(rows.mapInPandas(counted, fields)).collect()) == 7
    assert made.value == 500


def test_queue_stats_add_up_to_player_stats(spark, base):
    n, _ = _facts(spark, base)
    by_queue = FX.player_queue_stats(n.facts, n.matches).toPandas()
    assert not by_queue.duplicated(["player_id", "queue_id"]).any()
    got = by_queue.groupby("player_id")[["games", "wins"]].sum()
    want = FX.player_stats(n.facts).toPandas().set_index("player_id")[["games", "wins"]]
    assert got.sort_index().equals(want.sort_index())


def test_champion_matchups(spark):
    # Made-up participants: one matchup twice, once with the sides listed the other way round.
    rows = [("M1", "TOP", 7, 100, True, 900, True), ("M1", "TOP", 3, 200, False, 1000, True),
            ("M2", "TOP", 3, 100, True, 1300, True), ("M2", "TOP", 7, 200, False, 1000, True),
            ("M3", "TOP", 3, 100, True, 1, True), ("M3", "TOP", 7, 100, True, 1, True),
            ("M3", "", 3, 100, True, 1, True), ("M3", "", 7, 200, True, 1, True),
            ("M4", "TOP", 3, 100, True, 1, False), ("M4", "TOP", 7, 200, None, 1, True)]
    p = spark.createDataFrame(rows, "match_id string, team_position string, champion_id int, team_id int, win boolean, gold int, ok boolean")
    assert [tuple(r) for r in FX.champion_matchups(p).collect()] == [("TOP", 3, 7, 2, 1, 0.5, 200.0)]
