"""Versioned static game data: latest version, file refreshes, champion dimension.

Static tables are fixed-size (a handful of versions, four files, two
languages), so joins against them are broadcast. File contents are carried
verbatim; only the champion file is parsed, into dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J

# The files one refresh tries, in order.
STATIC_FILES = ["champion.json", "item.json", "summoner.json", "runesReforged.json"]
DEFAULT_LANG = "zh_TW"
INT_MAX = 2147483647


def latest_versions(static_versions: DataFrame) -> DataFrame:
    """First element of each listing (by position); an empty or null list is an error."""
    first = F.try_element_at(F.col("versions"), F.lit(1))
    return static_versions.select("listing_id", first.alias("latest_version"),
                                  first.isNull().alias("error"))


def chosen_files(static_files: DataFrame) -> DataFrame:
    """Per (version, lang, file_name): the latest fetch with non-null content, found flag."""
    order = F.struct(F.col("content").isNotNull().alias("u"), F.col("fetched_at").alias("t"))
    return static_files.groupBy("version", "lang", "file_name").agg(
        F.max_by("content", order).alias("content"),
    ).withColumn("found", F.col("content").isNotNull())


def refresh_report(chosen: DataFrame, keys: DataFrame) -> DataFrame:
    """For each (version, lang) in keys: which of the four files were found, in file order."""
    files = F.array(*[F.lit(f) for f in STATIC_FILES])
    found_files = (chosen.where(F.col("found"))
                   .groupBy("version", "lang").agg(F.collect_set("file_name").alias("_found")))
    j = keys.join(found_files, ["version", "lang"], "left").withColumn(
        "_found", F.coalesce(F.col("_found"), F.array().cast("array<string>")))
    ok = F.filter(files, lambda f: F.array_contains(F.col("_found"), f))
    bad = F.filter(files, lambda f: ~F.array_contains(F.col("_found"), f))
    out = j.select("version", "lang", ok.alias("success_files"), bad.alias("failed_files"))
    out = out.withColumn("success_count", F.size("success_files").cast("long")).withColumn(
        "failed_count", F.size("failed_files").cast("long"))
    return out.withColumn("status", F.when(F.col("failed_count") == 0, 200)
                          .when(F.col("success_count") == 0, 502).otherwise(207))


def champion_dimension(chosen: DataFrame) -> DataFrame:
    """(version, lang, champion_key, id, name) from each found champion file."""
    c = chosen.where((F.col("file_name") == "champion.json") & F.col("found")).withColumn(
        "doc", F.expr("try_parse_json(content)"))
    c = c.where(F.expr(J.vtype("doc", "$.data")).startswith("OBJECT"))
    entries = c.select("version", "lang", F.explode(F.expr(
        "try_variant_get(doc, '$.data', 'map<string, variant>')")).alias("_k", "e"))
    key_txt = F.expr(J.strict_string("e", "$.key"))
    digits = key_txt.rlike(r"^[0-9]+\z")
    key_num = F.when(digits, F.expr(
        "try_cast(try_variant_get(e, '$.key', 'string') AS BIGINT)"))
    return entries.where(digits & key_num.isNotNull() & (key_num <= INT_MAX)).select(
        "version", "lang", key_num.cast("int").alias("champion_key"),
        F.expr("try_variant_get(e, '$.id', 'string')").alias("id"),
        F.expr("try_variant_get(e, '$.name', 'string')").alias("name"))


def listing_positions(static_versions: DataFrame, listing_id: int) -> DataFrame:
    """(version, pos) of one listing; pos 1 is the newest."""
    return (static_versions.where(F.col("listing_id") == listing_id)
            .select(F.posexplode("versions").alias("pos", "version"))
            .select("version", (F.col("pos") + 1).alias("pos")))


def version_diff(dim: DataFrame, positions: DataFrame) -> DataFrame:
    """Champion changes between consecutive listed versions that both have dimension rows."""
    have = dim.select("lang", "version").distinct().join(positions, "version")
    w = Window.partitionBy("lang").orderBy(F.col("pos").desc())
    # A listed version without rows separates its neighbours: they are not compared.
    pairs = have.withColumn("to_version", F.lead("version").over(w)).withColumn("to_pos", F.lead("pos").over(w)).where(
        F.col("to_pos") == F.col("pos") - 1).select("lang", F.col("version").alias("from_version"), "to_version")
    old = dim.select("lang", F.col("version").alias("from_version"), "champion_key",
                     F.col("name").alias("old_name"), F.lit(True).alias("_in_old"))
    new = dim.select("lang", F.col("version").alias("to_version"), "champion_key",
                     F.col("name").alias("new_name"), F.lit(True).alias("_in_new"))
    a = pairs.join(old, ["lang", "from_version"])
    b = pairs.join(new, ["lang", "to_version"])
    j = a.join(b, ["lang", "from_version", "to_version", "champion_key"], "full")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "lang", "from_version", "to_version", "champion_key", "change", "old_name", "new_name")
