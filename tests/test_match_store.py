"""Strict document reading and the match store, on small made-up documents."""

import datetime as dt
import itertools
import json

import pytest

from matchlens.functions import json_fields as J
from matchlens.operators import documents as D
from matchlens.operators.match_store import import_documents, match_store, stored_tables
from matchlens.operators.warehouse import FACT_COLUMNS, MATCH_COLUMNS, normalize
from matchlens.sources.tables import SCHEMAS

from .compare import bag

T0 = dt.datetime(2026, 1, 31, 23, 0)


def payload(kills=1, start=1_769_900_000_000, puuids=("p1", "p2"), **info):
    people = [dict(puuid=p, championName="Ahri", teamPosition="MIDDLE", kills=kills, deaths=0, assists=2, win=True, totalMinionsKilled=5,
                   neutralMinionsKilled=1, goldEarned=900, championId=103, teamId=100) for p in puuids]
    return json.dumps(dict(info=dict(gameStartTimestamp=start, queueId=420, gameDuration=1800, participants=people) | info))


@pytest.mark.parametrize("text,strict,loose", [
    ('{"a":1}', True, True), (' {"a":1}\n', True, True), ("null", True, True), ('{"a":1,"a":2}', False, True), ('{"a":1} x', False, False),
    ('{"a":1}{"b":2}', False, False), ('{"a":1},{"b":2}', False, False), ('{"a":1},"end"', False, False), ('{"a":1}]', False, False),
    ('{"a":1}] [2', False, False), ("{'a':1}", False, False), ("{a:1}", False, False), ('{"a":', False, False), ("", False, False), (None, False, False)])
def test_one_json_value_and_nothing_else(spark, text, strict, loose):
    row = spark.createDataFrame([(text,)], "t string").selectExpr(f"{J.document('t')} IS NOT NULL", J.is_json("t")).first()
    assert tuple(row) == (strict, loose)


def test_reasons_of_failed_matches(spark):
    cases = {
        "fine": (payload(), None), "absent": (payload(puuids=["p2"]), "participant_absent"),
        "absent, no start": (payload(puuids=["p2"], start=None), "participant_absent"), "absent, no queue": (payload(puuids=[], queueId="7"), "participant_absent"),
        "no start": (payload(start=None), "malformed"), "year 10000": (payload(start=253402300800000), "malformed"),
        "year 9999": (payload(start=253402300799999), None), "year 0": (payload(start=-62135596800001), "malformed"),
        "more text": (payload() + " more", "malformed"), "two documents": (payload() * 2, "malformed"), "never landed": (None, "fetch_failed")}
    docs = spark.createDataFrame([(k, p, T0) for k, (p, _) in cases.items()], SCHEMAS["match_documents"])
    pairs = spark.createDataFrame([("p1", k) for k in cases], "puuid string, match_id string")
    got = {r.match_id: r.failure_reason for r in D.classify_pairs(pairs, D.parsed_matches(docs)).collect()}
    assert got == {k: want for k, (_, want) in cases.items()}


def test_any_batches_in_any_order_give_the_same_tables(spark, tmp_path):
    """A newer fetch replaces what an older one gave, and may take rows away; nulls and repeats change nothing."""
    players = spark.createDataFrame([(i, f"p{i}", "n", "t", T0, T0) for i in (1, 2)], SCHEMAS["players"])
    later = T0 + dt.timedelta(days=1)
    batches = [
        [("m1", payload(1), T0), ("m2", payload(1), later), ("m3", None, later), ("m4", payload(3), T0)],
        [("m1", payload(7), later), ("m2", payload(9), T0), ("m3", payload(2, start=None), T0), ("m4", "broken", later)],
        [("m1", None, later + dt.timedelta(days=1)), ("m5", payload(4, puuids=["p2", "x"]), T0), ("m1", payload(7), later)]]
    n = normalize(spark.createDataFrame(sum(batches, []), SCHEMAS["match_documents"]), players)
    want = [bag(t.collect()) for t in (n.matches.select(*MATCH_COLUMNS), n.facts.select(*FACT_COLUMNS), n.rejects)]
    assert len(want[1]) and {r.kills for r in n.facts.where("match_id = 'm1'").collect()} == {7}
    for order in itertools.islice(itertools.permutations(batches), 0, 6, 2):
        store = match_store(spark, str(tmp_path / f"store-{len(list(tmp_path.iterdir()))}"), buckets=3)
        for batch in [*order, order[0]]:
            import_documents(store, spark.createDataFrame(batch, SCHEMAS["match_documents"]), players)
        got = stored_tables(match_store(spark, store.path))
        assert [bag(t.collect()) for t in (got.matches, got.facts, got.rejects)] == want


def test_only_touched_buckets_are_written(spark, tmp_path):
    players = spark.createDataFrame([(1, "p1", "n", "t", T0, T0)], SCHEMAS["players"])
    store = match_store(spark, str(tmp_path / "store"), buckets=16)
    import_documents(store, spark.createDataFrame([(f"m{i}", payload(), T0) for i in range(60)], SCHEMAS["match_documents"]), players)
    import_documents(store, spark.createDataFrame([("m3", payload(5), T0)], SCHEMAS["match_documents"]), players)
    written = spark.read.parquet(store.log).groupBy("number").count().orderBy("number").collect()
    assert written[1]["count"] == 1 < written[0]["count"]
    assert store.read("match_players").count() == 60 and store.read("match_players").where("kills = 5").count() == 1


def test_store_without_documents(spark, tmp_path):
    store = match_store(spark, str(tmp_path / "store"))
    import_documents(store, spark.createDataFrame([], SCHEMAS["match_documents"]), spark.createDataFrame([], SCHEMAS["players"]))
    assert stored_tables(store).facts.isEmpty()
