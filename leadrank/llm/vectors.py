"""Shared helpers for vector search over embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def select_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return one ``(vec_id, embedding)`` row per id, in double precision.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector.
    """
    typed_df = embeddings_df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def top_k_per_query(hits_df: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``. Spark prunes before the shuffle."""
    window_spec = Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    return hits_df.withColumn("rank", row_number().over(window_spec)).filter(
        col("rank") <= k
    )
