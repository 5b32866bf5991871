"""Writing derived tables: fresh snapshot paths, idempotent batch partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; refuse a path that already exists (single writer assumed)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in df; others keep their files.

    Re-running the same write (after a lost executor or a restart) replaces
    the same partitions with the same rows, so the write is idempotent.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()
