"""Validation of stored latent vectors before clustering.

Usable: a non-null vector of exactly ``width`` finite values. Rows equal in
shop_id are copies, so each shop is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def _non_finite(vector: str) -> Column:
    return F.exists(F.col(vector), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(INF)))


def embedding_reason(vector: str = "vector", width: int = 5) -> Column:
    """First failing check: null_vector, bad_length, non_finite; null when usable."""
    return (F.when(F.col(vector).isNull(), F.lit("null_vector"))
            .when(F.size(vector) != width, F.lit("bad_length"))
            .when(_non_finite(vector), F.lit("non_finite")))


def valid_embeddings(embeddings: DataFrame, vector: str = "vector", width: int = 5,
                     key: str = "shop_id") -> DataFrame:
    """``(key, vector)`` of usable rows, one per shop."""
    return (embeddings.filter(embedding_reason(vector, width).isNull())
            .select(key, vector).dropDuplicates([key]))


def embedding_rejects(embeddings: DataFrame, vector: str = "vector", width: int = 5,
                      key: str = "shop_id") -> DataFrame:
    """One row per distinct rejected row, with its reason."""
    return (embeddings.select(key, embedding_reason(vector, width).alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct())
