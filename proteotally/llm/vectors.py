"""Helpers for validating embedding tables and computing exact cosine similarities in tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    greatest,
    size,
)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``id, vector`` row for each ``vec_id`` with a valid ``embedding``.

    Null ids are dropped, as are vectors that are null, zero or contain a null or non-finite
    component. If an id has several vectors, the greatest in array order is kept.
    """
    return deduplicate_by_id(filter_valid_embeddings(embeddings))


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Filter like :func:`get_valid_vectors`, but keep duplicate ids to avoid a shuffle."""
    df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    # Spark orders NaN above infinity, so the min and max detect any non-finite component.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    return df.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosines and keeps squares from overflowing.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def compute_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / compute_row_norms(matrix)[:, None]


def compute_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarities of two matrices.

    Identical row pairs give bit-identical results regardless of position, which preserves ties.
    """
    return (left * right).sum(axis=1) / (
        compute_row_norms(left) * compute_row_norms(right)
    )
