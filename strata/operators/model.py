"""Round-death model: predict from a round's opening board and tray whether the
round ends the game.

Features are closed-form board expressions (complexity, empty cells, exposed
edges, concave corners) and tray totals from the piece dimension; training is
Spark ML logistic regression, so fitting runs on the executors.  Rounds are
split by a stable hash of their key, so the held-out set is the same in every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import boards
from strata.operators.moves import R

FEATURES = ["complexity", "empty_cells", "exposed", "concave", "tray_cells", "tray_weight"]


def round_features(rollup: DataFrame, dims: DataFrame) -> DataFrame:
    r = rollup.where(F.col("validity") == 1).select(*R, "board_mask", "opening_tray", "is_final")
    slots = r.select(*R, F.explode("opening_tray").alias("piece_id"))
    d = F.broadcast(dims.select("piece_id", "cells", "difficulty_weight"))
    tray = slots.join(d, "piece_id", "left").groupBy(*R).agg(
        F.sum("cells").alias("tray_cells"), F.avg("difficulty_weight").alias("tray_weight"))
    m = F.col("board_mask")
    e, c = boards.edges(m), boards.corners(m)
    f = boards.with_complexity(r.join(tray, R, "left"), "board_mask").select(
        *R, F.col("complexity").cast("double").alias("complexity"), boards.empty_cells(m).cast("double").alias("empty_cells"),
        e["exposed"].cast("double").alias("exposed"), c["concave"].cast("double").alias("concave"),
        F.coalesce("tray_cells", F.lit(0)).cast("double").alias("tray_cells"),
        F.coalesce("tray_weight", F.lit(1.0)).cast("double").alias("tray_weight"),
        F.col("is_final").cast("double").alias("label"))
    held = F.pmod(F.xxhash64(*R), F.lit(5)) == 0
    return f.withColumn("split", F.when(held, F.lit("test")).otherwise(F.lit("train")))


def round_death_model(rollup: DataFrame, dims: DataFrame) -> DataFrame:
    """Held-out rounds with their label and predicted probability of ending the game."""
    # One pass over the move and round plans feeds scaling, fitting and scoring.
    data = round_features(rollup, dims).persist()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select(*R, F.col("label").cast("int").alias("ends_game"),
                         vector_to_array("probability")[1].alias("p_ends_game"))
