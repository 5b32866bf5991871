"""Match documents: choose one fetch per match and read it strictly.

Every fetch is parsed where it is read (into VARIANT; invalid text, text after
the document and repeated keys give null) and exploded into compact typed rows, one
per participant element, before anything is shuffled. Choosing the latest
fetch of each match then moves these rows, a small fraction of the raw JSON,
instead of the payloads. Field reads are top-level expressions over the
exploded rows, so they run in generated code.

For a per-player pick the rows of a match are gathered back into an array
(grouped on the match_id partitioning the choice already produced, so
without another shuffle) and searched with filter().
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.clock import MAX_MS, MIN_MS, local_game_date, utc_from_ms
from ..functions.labels import lane_label, queue_label

INT_MAX = 2147483647

_P = "e"  # lambda variable for one participant element


def _participant_fields(e: str) -> list[tuple[str, str]]:
    """(name, SQL expression) of every typed participant field, read from variant e."""
    return [
        ("puuid", J.strict_string(e, "$.puuid")),
        ("puuid_state", f"CASE {J.vtype(e, '$.puuid')} WHEN 'STRING' THEN 'string' "
                        f"WHEN 'VOID' THEN 'null' ELSE 'invalid' END"),
        ("puuid_missing", f"{J.vtype(e, '$.puuid')} IS NULL"),
        ("champion", J.strict_string(e, "$.championName")),
        ("champion_state", J.value_state(e, "$.championName", "STRING")),
        ("team_position", J.strict_string(e, "$.teamPosition")),
        ("position_state", J.value_state(e, "$.teamPosition", "STRING")),
        ("kills", J.strict_int(e, "$.kills")),
        ("deaths", J.strict_int(e, "$.deaths")),
        ("assists", J.strict_int(e, "$.assists")),
        ("win", J.strict_bool(e, "$.win")),
        ("lane_cs", J.strict_int(e, "$.totalMinionsKilled")),
        ("jungle_cs", J.strict_int(e, "$.neutralMinionsKilled")),
        ("gold", J.strict_int(e, "$.goldEarned")),
        ("champion_id", J.strict_int(e, "$.championId")),
        ("team_id", J.strict_int(e, "$.teamId")),
        ("subteam_id", J.strict_int(e, "$.playerSubteamId")),
        ("subteam_state", f"CASE {J.vtype(e, '$.playerSubteamId')} WHEN 'BIGINT' THEN 'value' "
                          f"WHEN 'VOID' THEN 'null' ELSE "
                          f"IF({J.vtype(e, '$.playerSubteamId')} IS NULL, 'missing', 'invalid') END"),
        ("participant_id", J.strict_int(e, "$.participantId")),
        ("riot_name", J.strict_string(e, "$.riotIdGameName")),
        ("riot_tag", J.strict_string(e, "$.riotIdTagline")),
    ]


def fields_ok(p: Column) -> Column:
    """Participant fields the summary needs are present with their JSON type."""
    return (
        p["kills"].isNotNull() & p["deaths"].isNotNull() & p["assists"].isNotNull()
        & p["win"].isNotNull() & p["lane_cs"].isNotNull() & p["jungle_cs"].isNotNull()
        & p["gold"].isNotNull()
        & (p["champion_state"] != "invalid") & (p["position_state"] != "invalid")
    )


def latest_payloads(documents: DataFrame) -> DataFrame:
    """One row per match_id: the latest fetch with a non-null payload.

    A hash aggregate with map-side partial aggregation; the repeated fetches of
    one match collapse before the shuffle. Exact repeats share fetched_at and
    payload, so max_by is deterministic.
    """
    return (
        documents.where(F.col("payload").isNotNull())
        .groupBy("match_id")
        .agg(F.max_by("payload", "fetched_at").alias("payload"),
             F.max("fetched_at").alias("fetched_at"))
    )


MATCH_FIELDS = ["parsed", "game_start_ms", "queue_id", "map_id", "game_duration", "has_parts"]
ELEMENT_FIELDS = [n for n, _ in _participant_fields("e")]


def copy_rows(documents: DataFrame) -> DataFrame:
    """Every fetch with a non-null payload, parsed and exploded where it is read.

    One row per participant element (slot 1..n), or a single row with a null
    slot when the document does not parse, has no participant array, or the
    array is empty. Match-level fields repeat on every row of the fetch.
    """
    doc = (documents.where(F.col("payload").isNotNull())
           .select("match_id", "fetched_at", F.expr(J.document("payload")).alias("doc")))
    parsed = doc.select(
        "match_id", "fetched_at",
        F.col("doc").isNotNull().alias("parsed"),
        F.expr(J.strict_long("doc", "$.info.gameStartTimestamp")).alias("game_start_ms"),
        F.expr(J.strict_int("doc", "$.info.queueId")).alias("queue_id"),
        F.expr(J.strict_int("doc", "$.info.mapId")).alias("map_id"),
        F.expr(J.strict_int("doc", "$.info.gameDuration")).alias("game_duration"),
        F.expr("try_variant_get(doc, '$.info.participants', 'array<variant>')").alias("elems"))
    return (parsed.select("match_id", "fetched_at", *MATCH_FIELDS[:-1],
                          F.col("elems").isNotNull().alias("has_parts"),
                          F.posexplode_outer("elems").alias("pos", "e"))
            .select("match_id", "fetched_at", *MATCH_FIELDS,
                    (F.col("pos") + 1).cast("int").alias("slot"),
                    *[F.when(F.col("e").isNotNull(), F.expr(x)).alias(n)
                      for n, x in _participant_fields("e")]))


def chosen_rows(documents: DataFrame, wanted_ids: DataFrame | None = None) -> DataFrame:
    """copy_rows of the latest non-null fetch of each match; exact repeats collapse.

    One shuffle of the compact rows by match_id. When wanted_ids is given, the
    documents are first restricted to those ids (a semi-join that adaptive
    execution broadcasts when the id list is small).
    """
    if wanted_ids is not None:
        documents = documents.join(wanted_ids.select("match_id").distinct(), "match_id", "left_semi")
    rows = copy_rows(documents)
    latest = rows.withColumn("_latest", F.max("fetched_at").over(Window.partitionBy("match_id")))
    latest = latest.where(F.col("fetched_at") == F.col("_latest")).drop("_latest")
    one = Window.partitionBy("match_id", "slot").orderBy("fetched_at")
    return latest.withColumn("_copy", F.row_number().over(one)).where(F.col("_copy") == 1).drop("_copy")


def match_rows(documents: DataFrame, wanted_ids: DataFrame | None = None) -> DataFrame:
    """One row per match: the match-level fields of its chosen fetch."""
    rows = chosen_rows(documents, wanted_ids)
    return rows.where(F.col("slot").isNull() | (F.col("slot") == 1)).select(
        "match_id", "fetched_at", *MATCH_FIELDS)


def parsed_matches(documents: DataFrame, wanted_ids: DataFrame | None = None) -> DataFrame:
    """One row per match with its participants as parts: ARRAY<STRUCT> ordered by slot
    (null when the document has no participant array)."""
    rows = chosen_rows(documents, wanted_ids)
    elem = F.struct(F.col("slot"), *[F.col(n) for n in ELEMENT_FIELDS])
    g = rows.groupBy("match_id", "fetched_at", *MATCH_FIELDS).agg(
        F.array_sort(F.collect_list(F.when(F.col("slot").isNotNull(), elem))).alias("_parts"))
    return g.select("match_id", "fetched_at", *MATCH_FIELDS,
                    F.when(F.col("has_parts"), F.col("_parts")).alias("parts"))


def participant_rows(documents: DataFrame, wanted_ids: DataFrame | None = None) -> DataFrame:
    """One row per participant element of every chosen document (slot is 1-based)."""
    rows = chosen_rows(documents, wanted_ids).where(F.col("slot").isNotNull())
    return (rows.withColumn("fields_ok", fields_ok(F.struct(*[F.col(c) for c in (
                "kills", "deaths", "assists", "win", "lane_cs", "jungle_cs", "gold",
                "champion_state", "position_state")])))
            .withColumn("ok", F.col("fields_ok") & F.col("game_start_ms").isNotNull()
                        & F.col("queue_id").isNotNull()))


def extract_match_fields(documents: DataFrame) -> DataFrame:
    """Strictly typed fields of every participant of each chosen document."""
    rows = participant_rows(documents)
    return rows.select(
        "match_id", F.col("slot").cast("int").alias("slot"), "game_start_ms", "queue_id",
        "puuid", "puuid_state", "champion", "kills", "deaths", "assists", "win",
        "team_position", "lane_cs", "jungle_cs", "gold", "ok",
    )


def pick(parts: Column, puuid: Column) -> Column:
    """First element that is the requested player or has an invalid puuid.

    Elements with an explicit null puuid are skipped; elements after the stop
    are never consulted, so a later duplicate or bad element changes nothing.
    """
    stops = F.filter(parts, lambda e: (e["puuid_state"] == "invalid")
                     | ((e["puuid_state"] == "string") & (e["puuid"] == puuid)))
    return F.try_element_at(stops, F.lit(1))


def classify_pairs(pairs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Attach pick outcome, failure reason and summary fields to (puuid, match_id) pairs.

    pairs may carry any extra columns (request id, rank, echoed names). The join
    to documents is a left join: a pair whose document never landed still gets
    its row, with failure_reason 'fetch_failed'.
    """
    docs = parsed.select(
        "match_id", F.lit(True).alias("_landed"), "parsed", "game_start_ms",
        "queue_id", "parts")
    pairs = pairs.withColumnsRenamed({c: f"listed_{c}" for c in ("game_start_ms", "queue_id", "parts", "parsed")
                                      if c in pairs.columns})
    j = pairs.join(docs, "match_id", "left")
    p = F.col("_pick")
    found = (p["puuid_state"] == "string")
    cs_sum = p["lane_cs"].cast("long") + p["jungle_cs"].cast("long")
    j = j.withColumn("_pick", F.when(F.col("parts").isNotNull(), pick(F.col("parts"), F.col("puuid"))))
    outcome = (F.when(F.col("parts").isNull(), F.lit(None))
               .when(p.isNull(), F.lit("absent"))
               .when(found, F.lit("found"))
               .otherwise(F.lit("malformed")))
    # An absent player is told before the match's own fields are looked at.
    unusable = (
        ~fields_ok(p) | (cs_sum > INT_MAX) | F.col("queue_id").isNull()
        | F.col("game_start_ms").isNull() | ~F.col("game_start_ms").between(MIN_MS, MAX_MS)
    )
    reason = (F.when(F.col("_landed").isNull(), F.lit("fetch_failed"))
              .when(~F.col("parsed") | F.col("parts").isNull() | (p.isNotNull() & ~found), F.lit("malformed"))
              .when(p.isNull(), F.lit("participant_absent"))
              .when(unusable, F.lit("malformed")))
    return (
        j.withColumn("outcome", outcome)
        .withColumn("slot", F.when(p.isNotNull(), p["slot"].cast("int")))
        .withColumn("failure_reason", reason)
        .withColumn("ok", F.col("failure_reason").isNull())
    )


def summary_columns(c: DataFrame) -> list[Column]:
    """The fourteen summary fields (minus the echoed name and tag) of a classified pair."""
    p = F.col("_pick")
    return [
        F.coalesce(p["champion"], F.lit("")).alias("champion"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        p["win"].alias("win"),
        lane_label(p["team_position"]).alias("lane_name"),
        local_game_date(F.col("game_start_ms")).alias("game_date"),
        queue_label(F.col("queue_id")).alias("game_mode"),
        p["lane_cs"].alias("lane_cs"),
        p["jungle_cs"].alias("jungle_cs"),
        F.try_add(p["lane_cs"], p["jungle_cs"]).alias("total_cs"),
        p["gold"].alias("gold"),
    ]


SUMMARY_FIELDS = ["champion", "kills", "deaths", "assists", "win", "lane_name", "game_date",
                  "game_mode", "lane_cs", "jungle_cs", "total_cs", "gold"]


def distinct_listed_pairs(match_index: DataFrame) -> DataFrame:
    return match_index.select("puuid", "match_id").distinct()


def match_utc(parsed: DataFrame) -> Column:
    return utc_from_ms(F.col("game_start_ms"))
