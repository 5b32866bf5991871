"""Static data jobs against a Python model of the champion files and refresh rules."""

import json

import pandas as pd
import pytest

from matchlens.operators.static_data import version_diff
from matchlens.plans import static

from .test_documents_brute import _pdf

FILES = ["champion.json", "item.json", "summoner.json", "runesReforged.json"]


@pytest.fixture(params=["sf", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _chosen(files: pd.DataFrame):
    out = {}
    for r in files.sort_values("fetched_at").itertuples(index=False):
        k = (r.version, r.lang, r.file_name)
        if r.content is not None:
            out[k] = r.content
        else:
            out.setdefault(k, None)
    return out


def _dimension(chosen):
    rows = []
    for (v, lang, f), content in chosen.items():
        if f != "champion.json" or content is None:
            continue
        try:
            doc = json.loads(content)
        except ValueError:
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, dict):
            continue
        for e in data.values():
            key = e.get("key") if isinstance(e, dict) else None
            if isinstance(key, str) and key.isascii() and key.isdigit() and int(key) <= 2**31 - 1:
                name = e.get("name")
                rows.append((v, lang, int(key), e.get("id"), name if name is None else str(name)))
    return sorted(rows)


def test_static_dimension_matches_model(spark, base):
    got = sorted(tuple(r) for r in static.static_dimension(spark, base).collect())
    assert got == _dimension(_chosen(_pdf(spark, base, "static_files")))


def test_snapshot_keeps_failed_files_and_versions(spark, base):
    chosen = _chosen(_pdf(spark, base, "static_files"))
    want = {}
    for v in static.DEFAULT_REFRESHES:
        for f in FILES:
            c = chosen.get((v, "zh_TW", f))
            if c is not None:
                want[f] = (v, c)
    got = {r.file_name: (r.version, r.content) for r in static.write_static_snapshot(spark, base).collect()}
    assert got == want
    again = static.write_static_snapshot(spark, base, versions=static.DEFAULT_REFRESHES + ["16.15.1"])
    assert {r.file_name: (r.version, r.content) for r in again.collect()} == want


def test_refresh_errors_on_empty_listing(spark, base):
    versions = _pdf(spark, base, "static_versions")
    for r in versions.itertuples(index=False):
        out = static.static_data_refresh(spark, base, listing_id=int(r.listing_id)).collect()
        if r.versions is None or len(r.versions) == 0:
            assert out == []
        else:
            assert len(out) == 1 and out[0].version == r.versions[0]
            assert out[0].success_count + out[0].failed_count == 4


def test_version_diff_and_champion_names(spark, base):
    chosen = _chosen(_pdf(spark, base, "static_files"))
    dim = _dimension(chosen)
    listing = list(_pdf(spark, base, "static_versions").set_index("listing_id").loc[1, "versions"])
    pos = {v: i for i, v in enumerate(listing)}
    want = []
    for lang in sorted({d[1] for d in dim}):
        have = sorted({d[0] for d in dim if d[1] == lang and d[0] in pos}, key=lambda v: -pos[v])
        for old, new in zip(have, have[1:]):
            a = {d[2]: d[4] for d in dim if d[0] == old and d[1] == lang}
            b = {d[2]: d[4] for d in dim if d[0] == new and d[1] == lang}
            for k in sorted(set(a) | set(b)):
                if k not in a:
                    want.append((lang, old, new, k, "added", None, b[k]))
                elif k not in b:
                    want.append((lang, old, new, k, "removed", a[k], None))
                elif a[k] != b[k]:
                    want.append((lang, old, new, k, "renamed", a[k], b[k]))
    got = sorted(tuple(r) for r in static.static_version_diff(spark, base).collect())
    assert got == sorted(want)


def test_version_diff_does_not_bridge_a_version_without_rows(spark):
    dim = spark.createDataFrame([("1", "en", 7, "a"), ("3", "en", 7, "b"), ("4", "en", 7, "c")],
                                "version string, lang string, champion_key int, name string")
    listed = spark.createDataFrame([("4", 1), ("3", 2), ("2", 3), ("1", 4)], "version string, pos int")
    got = [(r.from_version, r.to_version, r.change) for r in version_diff(dim, listed).collect()]
    assert got == [("3", "4", "renamed")]
