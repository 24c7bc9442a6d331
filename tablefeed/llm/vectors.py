"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.ragged import numbers


def is_finite(vector: Column, upper_bound: float = float("inf")) -> Column:
    """Check that a vector is non-null and every component is a number with magnitude below ``upper_bound``."""
    is_within_bound = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < upper_bound
    )
    return F.coalesce(is_within_bound, F.lit(False))


def is_usable(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    return is_finite(vector) & F.exists(vector, lambda component: component != 0)


def quantise_vector(vector: Column, scale: int, largest: int = 2**53) -> Column:
    """Return ``floor(scale * component)`` as longs, or null if any is null, non-finite or ``>= largest`` in magnitude."""
    floored = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(is_finite(vector, largest / scale), floored)


def vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a vector, ignoring null components."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0")
                for salt in range(2)
            )
        )
    )


def select_usable_vectors(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_columns`` from usable rows, keeping the minimum row per ID."""
    df = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
        *extra_columns,
    )
    valid_df = df.where(F.col("vec_id").isNotNull() & is_usable(F.col("vector")))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(F.struct(*df.columns[1:])).alias("row"))
        .select("vec_id", "row.*")
    )


def matrix(lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array with one row per list."""
    return numbers(pc.list_flatten(lists)).astype(dtype).reshape(len(lists), -1)
