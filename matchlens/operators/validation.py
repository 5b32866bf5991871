"""Request validation: per-kind rule sets yielding field -> messages maps.

Every rule is a column expression, so validating a table of requests is one
narrow projection with no shuffle; valid rows and quarantined rows are two
complementary filters of the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank

# Messages returned to API clients, per field rule.
PUUID_BLANK = "puuid 不可為空"
PUUID_FORMAT = "puuid 格式不正確"
MATCH_ID_BLANK = "MatchId 不可為空"
MATCH_ID_FORMAT = "MatchIds 格式不正確"
GAME_NAME_BLANK = "GameName 不可為空"
TAG_LINE_BLANK = "TagLine 不可為空"
COUNT_RANGE = "Count must be between 20 and 50."
UNKNOWN_KIND = "unknown kind"

DEFAULT_COUNT = 20
MIN_COUNT = 20
MAX_COUNT = 50

# ASCII-only patterns anchored with \z, so a trailing newline or a non-ASCII
# digit never passes.
PUUID_PATTERN = r"^[A-Za-z0-9_-]{78}\z"
MATCH_ID_PATTERN = r"^[A-Z0-9]+_[0-9]+\z"

# Fields checked for each request kind.
KIND_FIELDS = {
    "player_summaries": ("GameName", "TagLine", "Count"),
    "match_ids": ("Puuid", "Count"),
    "puuid_lookup": ("GameName", "TagLine"),
    "riot_id_lookup": ("Puuid",),
    "match_document": ("MatchId",),
    "match_timeline": ("MatchId",),
}


def _msgs(*pairs: tuple[Column, str]) -> Column:
    return F.filter(
        F.array(*[F.when(cond, F.lit(msg)) for cond, msg in pairs]),
        lambda m: m.isNotNull())


def puuid_messages(puuid: Column) -> Column:
    return _msgs((is_blank(puuid), PUUID_BLANK),
                 (puuid.isNotNull() & ~puuid.rlike(PUUID_PATTERN), PUUID_FORMAT))


def match_id_messages(match_id: Column) -> Column:
    return _msgs((is_blank(match_id), MATCH_ID_BLANK),
                 (match_id.isNotNull() & ~match_id.rlike(MATCH_ID_PATTERN), MATCH_ID_FORMAT))


def game_name_messages(name: Column) -> Column:
    return _msgs((is_blank(name), GAME_NAME_BLANK))


def tag_line_messages(tag: Column) -> Column:
    return _msgs((is_blank(tag), TAG_LINE_BLANK))


def riot_id_messages(name: Column, tag: Column) -> Column:
    return _msgs((is_blank(name), GAME_NAME_BLANK), (is_blank(tag), TAG_LINE_BLANK))


def effective_count(count: Column) -> Column:
    return F.coalesce(count, F.lit(DEFAULT_COUNT))


def count_messages(count: Column) -> Column:
    n = effective_count(count)
    return _msgs((~n.between(MIN_COUNT, MAX_COUNT), COUNT_RANGE))


def _field_messages(field: str) -> Column:
    return {
        "Puuid": puuid_messages(F.col("puuid")),
        "MatchId": match_id_messages(F.col("match_id")),
        "GameName": game_name_messages(F.col("game_name")),
        "TagLine": tag_line_messages(F.col("tag_line")),
        "Count": count_messages(F.col("count")),
    }[field]


def errors_map() -> Column:
    """MAP<field, messages> for the rule set of each row's kind; fields that pass are absent."""
    empty = F.create_map().cast("map<string,array<string>>")
    expr = None
    for kind, fields in KIND_FIELDS.items():
        m = F.map_from_arrays(F.array(*[F.lit(f) for f in fields]),
                              F.array(*[_field_messages(f) for f in fields]))
        m = F.map_filter(m, lambda k, v: F.size(v) > 0)
        cond = F.col("kind") == F.lit(kind)
        expr = F.when(cond, m) if expr is None else expr.when(cond, m)
    unknown = F.create_map(F.lit("Kind"), F.array(F.lit(UNKNOWN_KIND)))
    return F.coalesce(expr.otherwise(unknown), empty)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add errors (field -> messages) and valid to every request row."""
    return (requests.withColumn("errors", errors_map())
            .withColumn("valid", F.size("errors") == 0))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, quarantined requests with their errors)."""
    return validated.where(F.col("valid")), validated.where(~F.col("valid"))
