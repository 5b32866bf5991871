"""Static game data jobs: version pick, refresh with snapshot, dimension, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import documents as D
from ..operators import static_data as S
from ..session import new_work_path
from ..sources.store import overwrite_partitions, path_exists
from ..sources.tables import Tables, read_table

DEFAULT_REFRESHES = ["16.13.1", "16.14.1", "16.15.1"]

REFRESH_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("success_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("success_files", T.ArrayType(T.StringType())),
    T.StructField("failed_files", T.ArrayType(T.StringType())), T.StructField("status", T.IntegerType())])

SNAPSHOT_COLUMNS = ["file_name", "version", "content"]


class EmptyVersionListError(RuntimeError):
    """The version listing is missing, null or empty: nothing can be refreshed."""


def latest_static_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.latest_versions(read_table(spark, base_dir, "static_versions"))


def scan_static_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.chosen_files(read_table(spark, base_dir, "static_files")).select(
        "version", "lang", "file_name", "content", "found")


def static_refresh_report(spark: SparkSession, base_dir: str) -> DataFrame:
    files = read_table(spark, base_dir, "static_files")
    keys = files.select("version", "lang").distinct()
    return S.refresh_report(S.chosen_files(files), keys).select(
        "version", "lang", "success_count", "failed_count", "success_files", "failed_files", "status")


def refresh_snapshot(spark: SparkSession, chosen: DataFrame, version: str, lang: str,
                     snapshot: str) -> DataFrame:
    """Try the four files of one version; replace fetched files in the snapshot, keep the rest.

    The snapshot is partitioned by file_name and written with dynamic
    partition overwrite, so only fetched files' partitions are replaced and a
    repeated refresh rewrites identical rows.
    """
    keys = spark.createDataFrame([(version, lang)], "version string, lang string")
    report = S.refresh_report(chosen, keys)
    fetched = (chosen.where((F.col("version") == version) & (F.col("lang") == lang) & F.col("found")
                            & F.col("file_name").isin(S.STATIC_FILES))
               .select("version", "content", "file_name"))
    if fetched.limit(1).count() > 0:
        overwrite_partitions(fetched, snapshot, ["file_name"])
    return report.select("version", "success_count", "failed_count", "success_files", "failed_files",
                         "status")


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    if not path_exists(spark, snapshot):
        return spark.createDataFrame([], "file_name string, version string, content string")
    return spark.read.parquet(snapshot).select(*SNAPSHOT_COLUMNS)


def static_data_refresh(spark: SparkSession, base_dir: str, listing_id: int = 1,
                        lang: str = S.DEFAULT_LANG, snapshot: str | None = None) -> DataFrame:
    """Refresh the snapshot from the latest version of one listing; one report row.

    An unknown listing or an empty version list aborts before anything is
    written and returns no row.
    """
    t = Tables(spark, base_dir)
    row = S.latest_versions(t.static_versions).where(F.col("listing_id") == listing_id).first()
    if row is None or row.error:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    snapshot = snapshot or new_work_path(spark, "static-snapshot")
    return refresh_snapshot(spark, S.chosen_files(t.static_files), row.latest_version, lang, snapshot)


def write_static_snapshot(spark: SparkSession, base_dir: str, versions: list[str] | None = None,
                          lang: str = S.DEFAULT_LANG, snapshot: str | None = None) -> DataFrame:
    """Apply refreshes in order to an empty snapshot and return its rows."""
    versions = versions or DEFAULT_REFRESHES
    snapshot = snapshot or new_work_path(spark, "static-snapshot")
    chosen = S.chosen_files(read_table(spark, base_dir, "static_files")).persist()
    for v in versions:
        refresh_snapshot(spark, chosen, v, lang, snapshot)
    return read_snapshot(spark, snapshot)


def static_mixed_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = write_static_snapshot(spark, base_dir)
    newest = DEFAULT_REFRESHES[-1]
    return snap.select("file_name", "version", F.lit(newest).alias("newest"),
                       (F.col("version") != F.lit(newest)).alias("stale"))


def static_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.champion_dimension(S.chosen_files(read_table(spark, base_dir, "static_files")))


def static_version_diff(spark: SparkSession, base_dir: str, listing_id: int = 1) -> DataFrame:
    t = Tables(spark, base_dir)
    dim = S.champion_dimension(S.chosen_files(t.static_files))
    return S.version_diff(dim, S.listing_positions(t.static_versions, listing_id))


def champion_names(static_files: DataFrame, static_versions: DataFrame, lang: str = "en_US",
                   listing_id: int = 1) -> DataFrame:
    """(champion_key, name) from the newest listed version that has the key."""
    dim = S.champion_dimension(S.chosen_files(static_files)).where(F.col("lang") == lang)
    pos = S.listing_positions(static_versions, listing_id)
    j = dim.join(pos, "version")
    return j.groupBy("champion_key").agg(F.min_by("name", "pos").alias("name"))


def champion_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, wins and KDA per champion over readable participants, with display names."""
    t = Tables(spark, base_dir)
    rows = D.participant_rows(t.match_documents).where(
        F.col("ok") & F.col("champion_id").isNotNull())
    from ..operators.facts import kda
    stats = rows.groupBy(F.col("champion_id").alias("champion_key")).agg(
        F.count("*").cast("long").alias("games"),
        F.count_if(F.col("win")).cast("long").alias("wins"),
        kda(F.col("kills"), F.col("deaths"), F.col("assists")).alias("kda"))
    names = champion_names(t.static_files, t.static_versions)
    return stats.join(names, "champion_key", "left").select(
        "champion_key", "name", "games", "wins",
        (F.col("wins") / F.col("games")).cast("double").alias("win_rate"), "kda")
