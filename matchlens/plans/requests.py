"""Jobs that answer tables of API requests: lookups, match lists, summaries, status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.clock import ms_from_utc
from ..functions.labels import classify_status
from ..functions.text import format_riot_id
from ..operators import documents as D
from ..operators import validation as V
from ..operators.lookup import (MAX_PAGE, recent_match_ids, resolve_puuids,
                                resolve_riot_ids)
from ..operators.match_cache import listed_at_the_time, savings_by_day
from ..operators.summaries import (SUMMARY_COLUMNS, SummaryResult, require_all_resolved,
                                   summarise, summaries_envelope, team_requests, team_totals, union_batches)
from ..operators.summaries import batch_status as batch_status_of
from ..session import new_work_path
from ..sources.store import write_new
from ..sources.tables import Tables, read_table

TEAM_PAGE = 10


def validated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.validate_requests(read_table(spark, base_dir, "requests"))


def _valid_of_kind(spark: SparkSession, base_dir: str, *kinds: str) -> DataFrame:
    v = validated_requests(spark, base_dir)
    return v.where(F.col("kind").isin(*kinds) & F.col("valid"))


# ---- validation -------------------------------------------------------------

def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated_requests(spark, base_dir).select("request_id", "kind", "valid", "errors")


def validate_puuid(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "requests").where(F.col("kind").isin("match_ids", "riot_id_lookup"))
    return r.select("request_id", V.puuid_messages(F.col("puuid")).alias("messages"))


def validate_match_id(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "requests").where(F.col("kind").isin("match_document", "match_timeline"))
    return r.select("request_id", V.match_id_messages(F.col("match_id")).alias("messages"))


def validate_riot_id(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    r = t.requests.where(F.col("kind").isin("player_summaries", "puuid_lookup")).select(
        F.lit("requests").alias("source"), "request_id", "game_name", "tag_line")
    c = t.roster_changes.select(F.lit("roster_changes").alias("source"),
                                F.col("seq").alias("request_id"), "game_name", "tag_line")
    u = r.unionByName(c)
    return u.select("source", "request_id",
                    V.riot_id_messages(F.col("game_name"), F.col("tag_line")).alias("messages"))


def validate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_table(spark, base_dir, "requests").where(F.col("kind").isin("player_summaries", "match_ids"))
    return r.select("request_id", V.effective_count(F.col("count")).cast("int").alias("effective_count"),
                    V.count_messages(F.col("count")).alias("messages"))


# ---- lookups ----------------------------------------------------------------

def resolve_puuid(spark: SparkSession, base_dir: str) -> DataFrame:
    """(name, tag) -> puuid for every puuid-lookup and player-summaries request."""
    t = Tables(spark, base_dir)
    r = t.requests.where(F.col("kind").isin("puuid_lookup", "player_summaries"))
    out = resolve_riot_ids(r.select("request_id", "game_name", "tag_line"), t.accounts)
    return out.select("request_id", F.col("resolved_puuid").alias("puuid"), "found")


def resolve_riot_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """puuid -> 'name#tag' for every valid Riot-ID lookup request."""
    t = Tables(spark, base_dir)
    r = _valid_of_kind(spark, base_dir, "riot_id_lookup").select("request_id", "puuid")
    return resolve_puuids(r, t.accounts).select("request_id", "riot_id", "found")


def recent_match_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A page of each valid match-list request's match ids, newest first."""
    t = Tables(spark, base_dir)
    r = _valid_of_kind(spark, base_dir, "match_ids").select(
        "request_id", "puuid", V.effective_count(F.col("count")).alias("effective_count"))
    ids = recent_match_ids(r, t.match_index, max_rank=MAX_PAGE)
    return ids.select("request_id", F.col("rank").cast("int").alias("rank"), "match_id", "game_start_ms")


def _scan_latest(docs: DataFrame) -> DataFrame:
    return D.latest_payloads(docs).select("match_id", "payload")


def scan_match_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw landed document of each valid document request, byte for byte."""
    t = Tables(spark, base_dir)
    r = _valid_of_kind(spark, base_dir, "match_document").select("request_id", "match_id")
    docs = t.match_documents.join(r.select("match_id").distinct(), "match_id", "left_semi")
    j = r.join(_scan_latest(docs), "match_id", "left")
    return j.select("request_id", "match_id", "payload", F.col("payload").isNotNull().alias("found"))


def scan_match_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw landed timeline of each valid timeline request, unparsed."""
    t = Tables(spark, base_dir)
    r = _valid_of_kind(spark, base_dir, "match_timeline").select("request_id", "match_id")
    tl = t.match_timelines.select("match_id", "payload", F.lit(True).alias("_row"))
    j = r.join(tl, "match_id", "left")
    return j.select("request_id", "match_id", "payload", F.col("_row").isNotNull().alias("found"))


def format_riot_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    a = read_table(spark, base_dir, "accounts")
    return a.select("puuid", "observed_at", format_riot_id(F.col("game_name"), F.col("tag_line")).alias("riot_id"))


def classify_fetch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed upstream calls with the response status, title, detail and log level for API clients."""
    f = read_table(spark, base_dir, "fetch_log")
    failed = f.where(F.col("upstream_status").isNull() | ~F.col("upstream_status").between(200, 299))
    c = classify_status(F.col("upstream_status"))
    return failed.select("request_id", "logged_at", "path", "upstream_status",
                         c["status"].alias("status"), c["title"].alias("title"),
                         c["detail"].alias("detail"), c["level"].alias("level"))


# ---- summaries --------------------------------------------------------------

def team_result(spark: SparkSession, base_dir: str, n: int = TEAM_PAGE, strict: bool = False) -> SummaryResult:
    t = Tables(spark, base_dir)
    result = summarise(team_requests(t.players, n), t.accounts, t.match_index, t.match_documents, n)
    if strict:
        require_all_resolved(result)
    return result


def team_match_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last ten matches of every roster member as summaries; failures are counted, not raised."""
    return team_result(spark, base_dir).rows.select(*SUMMARY_COLUMNS)


def team_match_summaries_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As team_match_summaries, but abort when any member is unresolved."""
    return team_result(spark, base_dir, strict=True).rows.select(*SUMMARY_COLUMNS)


def team_match_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_result(spark, base_dir).failures


def team_member_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_result(spark, base_dir).counts


def team_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_totals(team_result(spark, base_dir))


def union_member_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member batches concatenated with duplicates kept.

    Each member's batch is the single-player plan with that member as the only
    request; because the plan treats every request independently, running it
    over the whole roster at once is the bag union of the per-member batches.
    """
    return team_match_summaries(spark, base_dir)


def player_result(spark: SparkSession, base_dir: str) -> tuple[DataFrame, SummaryResult]:
    t = Tables(spark, base_dir)
    v = V.validate_requests(t.requests).where(F.col("kind") == "player_summaries")
    valid = v.where(F.col("valid")).select(
        "request_id", "game_name", "tag_line",
        V.effective_count(F.col("count")).alias("effective_count"))
    return v, summarise(valid, t.accounts, t.match_index, t.match_documents, V.MAX_COUNT)


def player_match_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_result(spark, base_dir)[1].rows.select(*SUMMARY_COLUMNS)


def player_match_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_result(spark, base_dir)[1].failures


def player_request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    v, _ = player_result(spark, base_dir)
    return v.where(~F.col("valid")).select("request_id", "kind", "errors")


def player_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_result(spark, base_dir)[1].counts.select("request_id", "success_count", "failed_count")


def _batch_status(v: DataFrame, res: SummaryResult) -> DataFrame:
    j = (v.select("request_id", "valid")
         .join(res.resolved.select("request_id", "found"), "request_id", "left")
         .join(res.counts, "request_id", "left"))
    status = (F.when(~F.col("valid"), 400).when(~F.col("found"), 404)
              .otherwise(F.col("status")))
    return j.select("request_id", "success_count", "failed_count", status.cast("int").alias("status"))


def batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every player-summaries request: 200/207/502, invalid 400, unknown 404."""
    v, res = player_result(spark, base_dir)
    return _batch_status(v, res)


def export_summaries_json(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """camelCase JSON envelope per answered player-summaries request.

    The bodies are written as text files, one JSON object per line, under
    out_path (a new folder below the shared work folder by default); the
    returned rows pair each written body with its request id.
    """
    _, res = player_result(spark, base_dir)
    out_path = out_path or new_work_path(spark, "summaries-json")
    env = summaries_envelope(res.rows, res.counts)
    env.select("body").write.mode("errorifexists").text(out_path)
    return env


# ---- request batch ----------------------------------------------------------

def serve_request_batch(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Validate a mixed batch, answer each request by its kind, one status per request.

    Validation runs first and only valid requests reach a lookup. Below out, by
    default a new folder below the shared one, `quarantine` gets the invalid
    requests with their messages and `answers` a table for each kind, in which
    a lookup that finds nothing has no row. Statuses are told from what was
    written.
    """
    t = Tables(spark, base_dir)
    out = out or new_work_path(spark, "request-batch")
    v = V.validate_requests(t.requests).checkpoint()
    write_new(v.where(~F.col("valid")).select("request_id", "kind", "errors"), f"{out}/quarantine")

    def asked(kind: str, *columns) -> DataFrame:
        return v.where(F.col("valid") & (F.col("kind") == kind)).select("request_id", *columns)

    count = V.effective_count(F.col("count")).alias("effective_count")
    names = resolve_riot_ids(asked("puuid_lookup", "game_name", "tag_line"), t.accounts)
    puuids = resolve_puuids(asked("riot_id_lookup", "puuid"), t.accounts)
    listings = recent_match_ids(asked("match_ids", "puuid", count), t.match_index, max_rank=MAX_PAGE)
    documents, timelines = asked("match_document", "match_id"), asked("match_timeline", "match_id")
    landed = t.match_documents.join(documents.select("match_id").distinct(), "match_id", "left_semi")
    summaries = summarise(asked("player_summaries", "game_name", "tag_line", count), t.accounts, t.match_index, t.match_documents, V.MAX_COUNT)
    answers = {
        "puuid_lookup": names.where("found").select("request_id", F.col("resolved_puuid").alias("puuid")),
        "riot_id_lookup": puuids.where("found").select("request_id", "riot_id"),
        "match_ids": listings.select("request_id", F.col("rank").cast("int").alias("rank"), "match_id", "game_start_ms"),
        "match_document": documents.join(_scan_latest(landed), "match_id"),
        "match_timeline": timelines.join(t.match_timelines.select("match_id", "payload"), "match_id"),
        "player_summaries": summaries.pairs.select("request_id", "match_id", "recency_rank", "ok", "failure_reason", "game_name", "tag_line", *D.SUMMARY_FIELDS),
        "unknown_players": summaries.resolved.where(~F.col("found")).select("request_id", "game_name", "tag_line"),
    }
    written = []
    for kind, answer in answers.items():
        write_new(answer, f"{out}/answers/{kind}")
        unknown = F.lit(kind == "unknown_players")
        written.append(spark.read.schema(answer.schema).parquet(f"{out}/answers/{kind}").select(
            "request_id", (F.col("ok") if "ok" in answer.columns else ~unknown).alias("ok"), unknown.alias("unknown")))
    found = union_batches(*written).groupBy("request_id").agg(F.count_if("ok").alias("n"), F.count_if(~F.col("ok")).alias("failed"), F.bool_or("unknown").alias("unknown"))
    n, failed = F.coalesce("n", F.lit(0)), F.coalesce("failed", F.lit(0))
    status = (F.when(~F.col("valid"), 400)
              .when(F.col("kind") == "player_summaries", F.when(F.col("unknown"), 404).otherwise(batch_status_of(n, failed)))
              .when((F.col("kind") == "match_ids") | (n > 0), 200).otherwise(404))
    return v.select("request_id", "kind", "valid").join(found, "request_id", "left").select(
        "request_id", "kind", status.cast("int").alias("status"), n.cast("long").alias("answer_rows"))


# ---- documents and listings -------------------------------------------------

def missing_match_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids the team run needs that have no usable landed document, each once."""
    t = Tables(spark, base_dir)
    resolved = resolve_riot_ids(team_requests(t.players, TEAM_PAGE), t.accounts).where(F.col("found"))
    wanted = recent_match_ids(
        resolved.select("request_id", F.col("resolved_puuid").alias("puuid"), "effective_count"),
        t.match_index, max_rank=TEAM_PAGE)
    by_id = wanted.groupBy("match_id").agg(F.countDistinct("request_id").alias("wanted_by"))
    usable = t.match_documents.where(F.col("payload").isNotNull()).select("match_id")
    return by_id.join(usable, "match_id", "left_anti").select("match_id", F.col("wanted_by").cast("long"))


def match_cache_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match fetches that a cache would have saved each day, to plan against the request quota."""
    t = Tables(spark, base_dir)
    valid = V.validate_requests(t.requests).where("valid")
    single = valid.where("kind = 'match_document'").select("request_id", "requested_at", "match_id")
    players = resolve_riot_ids(valid.where("kind = 'player_summaries'").select(
        "request_id", "requested_at", "game_name", "tag_line", V.effective_count(F.col("count")).alias("effective_count")), t.accounts)
    listed = listed_at_the_time(players.where("found").select(
        "request_id", "requested_at", "effective_count", F.col("resolved_puuid").alias("puuid")), t.match_index)
    return savings_by_day(single.unionByName(listed).checkpoint())


def dedupe_documents(documents: DataFrame) -> DataFrame:
    """One row per match_id: latest usable fetch (or the latest row when none is usable),
    with the number of copies and of distinct non-null payloads."""
    usable = F.col("payload").isNotNull()
    order = F.struct(usable.alias("u"), F.col("fetched_at").alias("t"))
    return documents.groupBy("match_id").agg(
        F.max_by(F.struct("payload", "fetched_at"), order).alias("k"),
        F.count("*").alias("copies"),
        F.countDistinct("payload").alias("distinct_payloads"),
    ).select("match_id", F.col("k.payload").alias("payload"), F.col("k.fetched_at").alias("fetched_at"),
             F.col("copies").cast("long"), F.col("distinct_payloads").cast("long"))


def merge_listings(match_index: DataFrame) -> DataFrame:
    """One row per (puuid, match_id) with first/last listing time and distinct listing count.

    Re-merging merged batches is idempotent: every column is a max, min or a
    distinct count over listing times, so splits and repeats fold to the same row.
    """
    return match_index.groupBy("puuid", "match_id").agg(
        F.max("game_start_ms").alias("game_start_ms"),
        F.min("listed_at").alias("first_listed"),
        F.max("listed_at").alias("last_listed"),
        F.countDistinct("listed_at").cast("long").alias("listings"))


def match_index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked puuid: listed ids with a usable document, a null-only fetch, none, or bad JSON."""
    t = Tables(spark, base_dir)
    doc_state = t.match_documents.groupBy("match_id").agg(
        F.max(F.expr(J.is_json("payload"))).alias("usable"),
        F.max(F.col("payload").isNotNull()).alias("any_payload"))
    first = t.match_index.groupBy("puuid", "match_id").agg(
        F.max("game_start_ms").alias("ms"), F.min("listed_at").alias("first_listed"))
    j = first.join(doc_state, "match_id", "left")
    lag = F.floor((ms_from_utc(F.col("first_listed")) - F.col("ms")) / F.lit(86400000))
    return j.groupBy("puuid").agg(
        F.count("*").cast("long").alias("listed"),
        F.count_if(F.col("usable")).cast("long").alias("usable"),
        F.count_if(F.col("any_payload") == F.lit(False)).cast("long").alias("null_only"),
        F.count_if(F.col("usable").isNull()).cast("long").alias("unlanded"),
        F.count_if(F.col("any_payload") & ~F.col("usable")).cast("long").alias("bad_json"),
        F.max(lag).cast("long").alias("max_lag_days"))
