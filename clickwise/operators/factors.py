"""Predictions and errors from stored factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.vectors import dot
from clickwise.operators.interactions import INTERACTION_MATRIX_SQL


def predict_pairs(matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Factor dot product for every matrix pair whose user and product both have factors."""
    u = user_factors.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("features").alias("_u"))
    i = item_factors.select(F.col("product_id").cast("bigint").alias("product_id"), F.col("features").alias("_i"))
    joined = matrix.select("user_id", "product_id", "interaction").join(u, "user_id", "inner").join(i, "product_id", "inner")
    return joined.select("user_id", "product_id", "interaction", dot("_u", "_i").alias("prediction"))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Pair count, RMSE and MAE of prediction against interaction (NULL errors without pairs)."""
    diff = F.col("prediction") - F.col("interaction")
    return predictions.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(F.abs(diff)).alias("mae"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

PREDICT_PAIRS_SQL = f"""
SELECT m.user_id, m.product_id, m.interaction,
       list_sum(list_transform(list_zip(u.features, i.features),
                               lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) AS prediction
FROM ({INTERACTION_MATRIX_SQL}) m
JOIN user_factors u ON u.user_id = m.user_id
JOIN item_factors i ON i.product_id = m.product_id
"""

PREDICTION_ERROR_SQL = f"""
SELECT count(*) AS pairs, sqrt(avg((prediction - interaction) * (prediction - interaction))) AS rmse,
       avg(abs(prediction - interaction)) AS mae
FROM ({PREDICT_PAIRS_SQL})
"""
