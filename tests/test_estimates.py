"""Approximate and learned outputs against their stated bounds, on real tables."""

import math

import numpy as np
import pandas as pd
import pytest

from matchlens.operators import documents as D
from matchlens.plans import model
from matchlens.sources.tables import SCHEMAS


def _rows(spark, base):
    docs = spark.read.schema(SCHEMAS["match_documents"]).parquet(f"{base}/match_documents.parquet")
    return D.participant_rows(docs)


def _rank_ok(values, q, got):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    tol = max(1, math.floor(0.01 * n))
    target = math.ceil(q * n)
    lo = v[max(target - tol, 1) - 1]
    hi = v[min(target + tol, n) - 1]
    return lo <= got <= hi


def _auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    s = pd.Series(ranks).groupby(pd.Series(p)).transform("mean").to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return (s[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_win_model_held_out_quality(spark, request, which):
    base = request.getfixturevalue(which)
    out = model.win_model(spark, base).toPandas()
    assert out["p_win"].between(0, 1).all()
    ids = out["match_id"].str.extract(r"(\d+)$")[0].astype("int64")
    assert (ids % 5 == 0).all()
    y = out["win"].astype(int).to_numpy()
    assert _auc(y, out["p_win"].to_numpy()) >= 0.80
    assert abs(out["p_win"].mean() - y.mean()) <= 0.03
