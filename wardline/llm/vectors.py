"""Shared helpers for embedding operators: vector validation, deduplication and in-task matrix conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def deduplicate_vectors(vectors: DataFrame, is_valid: Column) -> DataFrame:
    """Return one row per non-null ``vec_id`` with its smallest valid ``embedding``, or null if it has none."""
    with_ids = vectors.filter(col("vec_id").isNotNull())
    masked = with_ids.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("embedding")
    )
    return masked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert the vectors to the rows of a matrix, zero-padding the shorter ones."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = values
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, guarding against overflow and underflow. Rows must be non-zero."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
