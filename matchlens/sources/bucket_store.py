"""Stored tables that are replaced a bucket at a time.

Rows are cut into buckets by a hash of their key. A commit writes new files for
the buckets it touches and then adds one file to the commit log, which makes
them current. Readers take each bucket from its newest commit. Nothing is
written over: a run that stops early leaves files that no reader looks at, and
running it again is safe. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import path_exists

LOG_SCHEMA = "number long, bucket int, folder string, buckets int"
DEFAULT_BUCKETS = 8


class BucketStore:
    """tables: schema of each table. buckets counts for a new store only; an existing one keeps its own."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, T.StructType], buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.tables = spark, path, tables
        self.log = f"{path}/commits"
        known = self._commits().agg(F.max("buckets")).first()[0]
        self.buckets = known or buckets

    def _commits(self) -> DataFrame:
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log)

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of a table, from all buckets or some; only their files are read."""
        live = self._commits().groupBy("bucket").agg(F.max_by("folder", "number").alias("folder"))
        if buckets is not None:
            live = live.where(F.col("bucket").isin(buckets))
        folders: dict[str, list[int]] = {}
        for r in live.collect():  # one row for each bucket
            folders.setdefault(r.folder, []).append(r.bucket)
        schema = self.tables[name]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema, T.StructField("folder", T.StringType()), T.StructField("bucket", T.IntegerType())]))
        current = reduce(Column.__or__, [(F.col("folder") == f) & F.col("bucket").isin(b) for f, b in sorted(folders.items())])
        return stored.parquet(f"{self.path}/{name}").where(current).select(*schema.names)

    def replace(self, tables: dict[str, DataFrame], key: str, buckets: list[int], partition_by: dict[str, Column] | None = None) -> None:
        """Make the given rows the whole content of the given buckets.

        partition_by: by table, a further column to part its files by.
        """
        folder = f"c-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            part = (partition_by or {}).get(name)
            rows = rows.select(*self.tables[name].names, self.bucket_of(key).alias("bucket"), *([] if part is None else [part.alias("part")]))
            by = ["bucket"] + ["part"] * (part is not None)
            # Rows in order of their folders keep one file open at a time.
            rows.repartition("bucket").sortWithinPartitions(*by).write.partitionBy(*by).parquet(f"{self.path}/{name}/folder={folder}")
        number = (self._commits().agg(F.max("number")).first()[0] or 0) + 1
        log = self.spark.createDataFrame([(number, b, folder, self.buckets) for b in buckets], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.log)
