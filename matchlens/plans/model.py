"""Win-probability model from a participant's own per-minute statistics.

Training and scoring are distributed with Spark ML: features are built with
column expressions, a logistic regression is fitted on the training matches
and applied to the held-out ones. No row leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents as D
from ..sources.tables import read_table

MIN_DURATION_S = 60
HOLD_OUT_MODULUS = 5

FEATURES = ["kills_pm", "deaths_pm", "assists_pm", "lane_cs_pm", "jungle_cs_pm", "gold_pm",
            "kda", "kp_share", "minutes"]


def model_rows(documents: DataFrame) -> DataFrame:
    """Readable participants of games of at least a minute, with per-minute features.

    Only the participant's own counters and the game duration are used; the
    outcome, team and other participants never enter the features.
    """
    rows = D.participant_rows(documents).where(
        F.col("ok") & (F.col("game_duration") >= MIN_DURATION_S))
    minutes = F.col("game_duration") / 60.0
    k, d, a = (F.col(c).cast("double") for c in ("kills", "deaths", "assists"))
    return rows.select(
        "match_id", F.col("slot").cast("int").alias("slot"), "win",
        (k / minutes).alias("kills_pm"), (d / minutes).alias("deaths_pm"), (a / minutes).alias("assists_pm"),
        (F.col("lane_cs") / minutes).alias("lane_cs_pm"), (F.col("jungle_cs") / minutes).alias("jungle_cs_pm"),
        (F.col("gold") / minutes).alias("gold_pm"),
        ((k + a) / F.greatest(d, F.lit(1.0))).alias("kda"),
        ((k + a) / F.greatest(k + a + d, F.lit(1.0))).alias("kp_share"),
        minutes.alias("minutes"),
        (F.regexp_extract("match_id", r"([0-9]+)\z", 1).cast("decimal(38,0)") % HOLD_OUT_MODULUS == 0)
        .alias("held_out"))


def fit_and_score(rows: DataFrame) -> DataFrame:
    train = rows.where(~F.col("held_out")).withColumn("label", F.col("win").cast("double"))
    test = rows.where(F.col("held_out"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select("match_id", "slot", "win",
                         vector_to_array("probability")[1].alias("p_win"))


def win_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_and_score(model_rows(read_table(spark, base_dir, "match_documents")))
