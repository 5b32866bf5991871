"""Joins that stay spread when a few keys hold much of one side.

Adaptive execution splits a large partition of a join only if both sides come
straight from a shuffle. It can't when the other side is aggregated on the key,
as lookups are. Here the rows of the largest keys are dealt over several parts,
and only these keys are copied to each part on the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows from which on a key is split, and the parts. Of more keys than MOST_HOT,
# those left whole hold less than one row in MOST_HOT each.
HOT_ROWS, PARTS, MOST_HOT = 200_000, 64, 1000


def join_hot(rows: DataFrame, keyed: DataFrame, on: list[str], how: str = "left",
             hot_rows: int = HOT_ROWS, parts: int = PARTS) -> DataFrame:
    """Join `keyed`, which has few rows for each key, to `rows`, of which some keys may have very many.

    Rows of a hot key are dealt by a hash of all their columns, and so are rows
    with a null key, which match nothing.
    """
    largest = rows.groupBy(*on).agg(F.count("*").alias("_n")).where(F.col("_n") >= hot_rows).orderBy(F.desc("_n"), *on).limit(MOST_HOT)
    # At most MOST_HOT rows.
    hot = F.broadcast(largest.select(*on, F.lit(True).alias("_hot")))
    unknown: Column = F.lit(False)
    for c in on:
        unknown |= F.col(c).isNull()
    dealt = F.when(F.col("_hot") | unknown, F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")).otherwise(0)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(hot, on, "left").withColumn("_part", dealt).drop("_hot")
    right = keyed.join(hot, on, "left").withColumn("_part", F.explode(copies)).drop("_hot")
    return left.join(right, [*on, "_part"], how).drop("_part")
