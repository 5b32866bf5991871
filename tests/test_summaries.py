"""Player-summaries requests, statuses and exported JSON against the brute-force model."""

import json

import pytest

from matchlens.plans import requests as req

from . import brute
from .test_documents_brute import _norm, _pdf


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _blank(v):
    return v is None or all(c.isspace() for c in v)


def _model(spark, base):
    t = {n: _pdf(spark, base, n) for n in ("requests", "accounts", "match_index", "match_documents")}
    chosen = brute.chosen_docs(t["match_documents"])
    rows, status, counts = [], {}, {}
    for r in t["requests"][t["requests"]["kind"] == "player_summaries"].itertuples(index=False):
        name, tag, count = brute._none(r.game_name), brute._none(r.tag_line), brute._none(r.count)
        n = 20 if count is None else int(count)
        if _blank(name) or _blank(tag) or not 20 <= n <= 50:
            status[r.request_id] = 400
            continue
        puuid = brute.resolve(name, tag, t["accounts"])
        if puuid is None:
            status[r.request_id] = 404
            continue
        ok = bad = 0
        for rank, mid in enumerate(brute.recent_ids(puuid, t["match_index"], n), start=1):
            reason, s = brute.classify(puuid, mid, chosen)
            if reason:
                bad += 1
            else:
                ok += 1
                rows.append(dict(request_id=r.request_id, match_id=mid, recency_rank=rank,
                                 game_name=name, tag_line=tag, **s))
        counts[r.request_id] = (ok, bad)
        status[r.request_id] = 200 if bad == 0 else (502 if ok == 0 else 207)
    return rows, status, counts


def test_player_summaries_status_and_export(spark, base):
    want_rows, want_status, want_counts = _model(spark, base)
    got = req.player_match_summaries(spark, base).toPandas()
    key = ["request_id", "match_id"]
    import pandas as pd
    w = _norm(pd.DataFrame(want_rows)[list(got.columns)], key)
    g = _norm(got, key)
    assert len(g) == len(w)
    for c in got.columns:
        assert list(g[c]) == list(w[c]), c
    st = {r.request_id: (r.status, r.success_count, r.failed_count) for r in req.batch_status(spark, base).collect()}
    assert {k: v[0] for k, v in st.items()} == want_status
    for k, (ok, bad) in want_counts.items():
        assert st[k][1:] == (ok, bad)
    bodies = {r.request_id: json.loads(r.body) for r in req.export_summaries_json(spark, base).collect()}
    assert set(bodies) == set(want_counts)
    by_req = {}
    for row in sorted(want_rows, key=lambda x: x["recency_rank"]):
        by_req.setdefault(row["request_id"], []).append(row)
    for k, body in bodies.items():
        assert (body["successCount"], body["failedCount"]) == want_counts[k]
        items = body["matchSummaryList"]
        assert [i["totalCS"] for i in items] == [x["total_cs"] for x in by_req.get(k, [])]
        assert all(set(i) == {"gameName", "tagLine", "champion", "kills", "deaths", "assists", "win",
                              "laneName", "gameDate", "gameMode", "laneCS", "jungleCS", "totalCS", "gold"}
                   for i in items)


def test_serve_request_batch_statuses(spark, sf):
    served = {r.request_id: r for r in req.serve_request_batch(spark, sf).collect()}
    valid = {r.request_id: r.valid for r in req.validate_requests(spark, sf).collect()}
    assert set(served) == set(valid)
    assert all((s.status == 400) == (not valid[k]) for k, s in served.items())
    for r in req.batch_status(spark, sf).collect():
        assert served[r.request_id].status == r.status
        assert served[r.request_id].answer_rows == (r.success_count or 0)
    for r in req.resolve_puuid(spark, sf).collect():
        s = served[r.request_id]
        if s.kind == "puuid_lookup" and s.status != 400:
            assert s.status == (200 if r.found else 404)


def test_team_plan_has_top_k_and_no_python_or_cartesian(spark, sf):
    plan = req.team_match_summaries(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan
