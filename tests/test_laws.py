"""Stated laws of the maintenance and roster jobs, on real and odd tables."""

import pytest
from pyspark.sql import functions as F
from matchlens.plans import maintenance, requests as req
from matchlens.sources.tables import SCHEMAS
from .compare import bag


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_merge_index_any_split_same_rows(spark, base, tmp_path):
    idx = spark.read.schema(SCHEMAS["match_index"]).parquet(f"{base}/match_index.parquet")
    whole = maintenance.merge_index_batch(None, idx)
    parts = idx.withColumn("_b", F.pmod(F.xxhash64("listed_at", "match_id"), F.lit(3)))
    acc = None
    for b in range(3):
        acc = maintenance.merge_index_batch(acc, parts.where(F.col("_b") == b).drop("_b"))
        acc = spark.createDataFrame(acc.collect(), acc.schema)
    again = maintenance.merge_index_batch(acc, idx)
    cols = maintenance.MERGED_INDEX_COLUMNS
    assert bag(acc.select(*cols).collect()) == bag(whole.select(*cols).collect())
    assert bag(again.select(*cols).collect()) == bag(whole.select(*cols).collect())
    written = maintenance.merge_match_index(spark, base, out_path=str(tmp_path / "merged"))
    assert bag(written.collect()) == bag(whole.select(*cols).collect())


def test_dedupe_is_idempotent_and_written(spark, base, tmp_path):
    out = maintenance.dedupe_match_documents(spark, base, out_path=str(tmp_path / "d1"))
    once = out.collect()
    again = req.dedupe_documents(out.select("match_id", "payload", "fetched_at")).collect()
    assert bag([r[:3] + (r.distinct_payloads,) for r in once]) == bag([r[:3] + (r.distinct_payloads,) for r in again])
    assert all(r.copies == 1 for r in again)
