"""Column functions on small built rows: labels, times, keys and validation edge cases."""

import pytest
from pyspark.sql import functions as F

from matchlens.functions.clock import local_game_date, local_date
from matchlens.functions.labels import classify_status, lane_label, queue_label
from matchlens.functions.text import format_riot_id, name_key, utf16_length
from matchlens.operators import validation as V


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_lane_labels(spark):
    codes = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY", "", "TEST", None, "top", "MID"]
    got = _one(spark, lane_label(F.col("p")), [(c,) for c in codes], "p string")
    assert got == ["上路", "打野", "中路", "下路", "輔助", "無路線", "未知路線:TEST", "未知路線:未知",
                   "未知路線:top", "未知路線:MID"]


def test_queue_labels(spark):
    got = _one(spark, queue_label(F.col("q")), [(q,) for q in (400, 420, 430, 440, 450, 480, 750, 1700)], "q int")
    assert got[0] == "Normal Draft Pick（一般選角）" and got[6] == "Clash 盃"
    assert got[7] == "未知模式 (QueueId=1700)"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_game_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one(spark, local_game_date(F.col("ms")),
                   [(1722931200000,), (1722960000000,), (1710009000999,)], "ms long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024/08/06 16:00:00", "2024/08/07 00:00:00", "2024/03/10 02:30:00"]


def test_local_date_crosses_midnight(spark):
    import datetime as dt
    got = _one(spark, local_date(F.col("t")), [(dt.datetime(2024, 8, 6, 16, 30),)], "t timestamp_ntz")
    assert got == [dt.date(2024, 8, 7)]


def test_error_classes(spark):
    got = spark.createDataFrame([(s,) for s in (429, 400, 404, 401, 403, 503, None)], "s int").select(
        classify_status(F.col("s")).alias("c")).collect()
    assert [r.c.status for r in got] == [429, 400, 404, 500, 500, 500, 500]
    assert got[0].c.detail == "查詢過快，請稍後再試試看!" and got[6].c.level == "Error"


def test_keys_lengths_and_riot_id(spark):
    df = spark.createDataFrame([("TW2 ", "Ab  ", "😀" * 16), ("0042", None, "中文")], "t string, n string, s string")
    r = df.select(name_key(F.col("t")).alias("k"), utf16_length(F.col("s")).alias("u"),
                  format_riot_id(F.col("n"), F.col("t")).alias("rid")).collect()
    assert [x.k for x in r] == ["tw2", "0042"]
    assert [x.u for x in r] == [32, 2]
    assert [x.rid for x in r] == ["Ab  #TW2 ", "#0042"]


def test_validation_edge_cases(spark):
    # Made-up request values for the test.
    puuids = [None, "", "   ", "a" * 78, "a" * 77, "a" * 77 + "+", "a" * 78 + "\n", " " + "a" * 77]
    got = _one(spark, V.puuid_messages(F.col("p")), [(p,) for p in puuids], "p string")
    assert got[0] == [V.PUUID_BLANK]
    assert got[1] == [V.PUUID_BLANK, V.PUUID_FORMAT] and got[2] == [V.PUUID_BLANK, V.PUUID_FORMAT]
    assert got[3] == []
    assert all(m == [V.PUUID_FORMAT] for m in got[4:])
    ids = ["TW2_123", "KR_1", "tw2_1", "TW2123", "TW2_", "TW2_1\n", "　", None]
    got = _one(spark, V.match_id_messages(F.col("m")), [(m,) for m in ids], "m string")
    assert got[:2] == [[], []]
    assert all(m == [V.MATCH_ID_FORMAT] for m in got[2:6])
    assert got[6] == [V.MATCH_ID_BLANK, V.MATCH_ID_FORMAT] and got[7] == [V.MATCH_ID_BLANK]
    got = _one(spark, V.count_messages(F.col("c")), [(c,) for c in (19, 20, 50, 51, None)], "c int")
    assert got == [[V.COUNT_RANGE], [], [], [V.COUNT_RANGE], []]
    got = _one(spark, V.riot_id_messages(F.col("n"), F.col("t")),
               [("　", "tw2"), (" a ", "\t"), ("x", "y")], "n string, t string")
    assert got == [[V.GAME_NAME_BLANK], [V.TAG_LINE_BLANK], []]


def test_unknown_kind_is_rejected(spark):
    df = spark.createDataFrame([(1, "delete_everything", None, None, None, None, None)],
                               "request_id long, kind string, game_name string, tag_line string, puuid string, "
                               "match_id string, count int")
    r = V.validate_requests(df).first()
    assert not r.valid and r.errors == {"Kind": ["unknown kind"]}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_truncate_hour_is_ntz_and_zone_free(spark, zone):
    import datetime as dt
    from matchlens.functions.clock import truncate_hour
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 45, 1),)], "t timestamp_ntz").select(
            truncate_hour(F.col("t")).alias("h"))
        assert df.schema["h"].dataType.simpleString() == "timestamp_ntz"
        assert df.first().h == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_epoch_micros_ignore_session_zone_gaps(spark, zone):
    import datetime as dt
    from matchlens.functions.clock import micros_from_utc, ms_from_utc
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    values = [dt.datetime(2024, 3, 10, 2, 45, 1, 123456), dt.datetime(2024, 3, 31, 2, 30),
              dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2025, 11, 2, 1, 30)]
    try:
        got = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz").select(
            micros_from_utc(F.col("t")).alias("us"), ms_from_utc(F.col("t")).alias("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    for v, r in zip(values, got):
        us = (v - epoch) // dt.timedelta(microseconds=1)
        assert r.us == us and r.ms == us // 1000
