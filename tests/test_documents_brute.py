"""Spark document jobs against the brute-force Python model, on real and odd tables."""

import pandas as pd
import pytest

from matchlens.plans import documents as jobs
from matchlens.plans import requests as req

from . import brute


def _pdf(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").toPandas().astype(object).where(
        lambda d: d.notna(), None)


def _norm(df, key):
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(key).reset_index(drop=True)


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_extract_match_fields_matches_model(spark, base):
    got = jobs.extract_match_fields(spark, base).toPandas()
    want = brute.extract_match_fields(_pdf(spark, base, "match_documents"))
    cols = list(want.columns)
    g, w = _norm(got[cols], ["match_id", "slot"]), _norm(want[cols], ["match_id", "slot"])
    assert len(g) == len(w)
    for c in cols:
        assert list(g[c]) == list(w[c]), c


def test_split_failed_matches_matches_model(spark, base):
    got = jobs.split_failed_matches(spark, base).toPandas()
    docs = _pdf(spark, base, "match_documents")
    chosen = brute.chosen_docs(docs)
    idx = _pdf(spark, base, "match_index")[["puuid", "match_id"]].drop_duplicates()
    want = pd.DataFrame([dict(puuid=r.puuid, match_id=r.match_id,
                              failure_reason=brute.classify(r.puuid, r.match_id, chosen)[0])
                         for r in idx.itertuples(index=False)])
    g = _norm(got[["puuid", "match_id", "failure_reason"]], ["puuid", "match_id"])
    w = _norm(want, ["puuid", "match_id"])
    assert len(g) == len(w)
    assert g.equals(w)
    assert (got["ok"] == got["failure_reason"].isna()).all()


def test_team_summaries_match_model(spark, base):
    rows = req.team_match_summaries(spark, base).toPandas()
    fails = req.team_match_failures(spark, base).toPandas()
    t = {n: _pdf(spark, base, n) for n in ("players", "accounts", "match_index", "match_documents")}
    w_rows, w_fails, unresolved = brute.team_summaries(t["players"], t["accounts"], t["match_index"],
                                                       t["match_documents"])
    key = ["request_id", "match_id"]
    g = _norm(rows, key)
    w = _norm(w_rows[list(rows.columns)], key)
    assert len(g) == len(w)
    for c in rows.columns:
        assert list(g[c]) == list(w[c]), c
    gf = _norm(fails[["request_id", "match_id", "failure_reason"]], key)
    wf = _norm(w_fails, key)
    assert gf.equals(wf)
    totals = req.team_outcome_counts(spark, base).first()
    assert totals.success_count == len(w_rows)
    assert totals.failed_count == len(w_fails)
    assert totals.unresolved_count == unresolved
