"""Helpers for embedding vectors in Spark DataFrames and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, struct


def is_valid_vector() -> Column:
    """Check that ``vec_id`` is not null and ``embedding`` is a nonzero vector of finite values."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    return coalesce(col("vec_id").isNotNull() & is_finite & is_nonzero, lit(False))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row whose ``vector`` sorts first for each ``vec_id``, so reruns and task retries are deterministic."""
    other_columns = [name for name in df.columns if name not in ("vec_id", "vector")]
    return (
        df.groupBy("vec_id")
        .agg(F.min(struct("vector", *other_columns)).alias("first"))
        .select("vec_id", "first.*")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors, scaling them first to avoid overflow or underflow when squaring."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
