"""PCA whitening of embeddings, fitted on the distinct vectors weighted by their row counts.

Vectors are deduplicated before any matrix multiplication. Each task sums the weighted, centred
outer products of its own vectors, and only the aggregated matrix is collected to the driver for
eigendecomposition. Every distinct vector is then whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.json_rows import named
from tablefeed.llm.frames import (
    make_arrow_udf,
    map_batches,
    temp_column_name,
    materialize,
)
from tablefeed.llm.ragged import RaggedArray, numbers
from tablefeed.llm.vectors import vector_digest, is_finite, matrix
from tablefeed.plans.joins import lookup_join

# A variance below this fraction of the largest is rounding noise, so its component cannot be scaled to unit variance.
MIN_VARIANCE = 1e-11
# A variance below this fraction of the mean's squared norm is also noise, since the mean has rounding error too.
_MEAN_NOISE = 1e-28


class WhiteningTransform(NamedTuple):
    """A fitted transform. The columns of ``components`` are unit eigenvectors, ordered by descending ``variances``."""

    weight: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


class WhiteningResult(NamedTuple):
    """Rows with their ``whitened`` vectors, the transform, and their covariance's maximum deviation from the identity."""

    rows: DataFrame
    model: WhiteningTransform
    identity_error: float


def whiten(
    rows: DataFrame,
    components: int | None = None,
    weight_by_count: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> WhiteningResult:
    """Add ``whitened``: each vector centred, projected onto the top ``components`` and scaled to unit variance.

    The covariance is normalised by the total weight. With ``weight_by_count`` a vector's weight is its
    row count; otherwise it is 1, so that repeated boilerplate does not dominate a component. Signs are
    chosen so that each component's largest-magnitude entry is positive. Zero-variance components are
    dropped, so a table with a single distinct vector produces empty arrays.

    All rows are preserved regardless of id, as are all columns except an existing ``whitened``. The
    result is null for vectors excluded from the fit: those that are null or empty, have a null or
    non-finite entry, or do not have the most common dimension (ties go to the larger dimension).
    Empty input produces empty output.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    vector = named(vector_column)
    valid = rows.select(vector.alias("vector")).where(
        is_finite(F.col("vector")) & (F.size("vector") > 0)
    )
    distinct = materialize(
        valid.groupBy("vector").agg(F.count("*").alias("copies")), "distinct-vectors"
    )
    distinct = distinct.withColumn(
        "weight", F.col("copies") if weight_by_count else F.lit(1)
    )

    dim_counts = distinct.groupBy(F.size("vector").alias("length")).agg(
        F.sum("copies").alias("rows"), F.sum("weight")
    )
    dim, _, total_weight = dim_counts.orderBy(
        F.desc("rows"), F.desc("length")
    ).first() or (0, 0, 0)
    distinct = distinct.where(F.size("vector") == dim)
    model = _decompose(
        total_weight, *_compute_moments(distinct, dim, total_weight), components
    )

    def transform(vectors: pa.Array) -> pa.Array:
        projected = model.transform(matrix(vectors))
        return RaggedArray.of_lengths(
            projected.ravel(), np.full(len(projected), projected.shape[1])
        ).to_lists()

    join_key = temp_column_name()
    result_column = temp_column_name()
    whitened = make_arrow_udf(transform, "array<double>")("vector").alias("vector")
    results = materialize(
        distinct.select(
            vector_digest(F.col("vector")).alias(join_key), "weight", whitened
        ),
        "whitened",
    )
    _, covariance = _compute_moments(results, len(model.variances), total_weight)
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)

    keyed = rows.withColumn(join_key, F.when(is_finite(vector), vector_digest(vector)))
    joined = lookup_join(
        keyed,
        results.select(join_key, F.col("vector").alias(result_column)),
        [join_key],
        id_column,
        "left",
    )
    return WhiteningResult(
        joined.withColumn("whitened", F.col(result_column)).drop(
            join_key, result_column
        ),
        model,
        float(identity_error),
    )


def _compute_moments(
    vectors: DataFrame, dim: int, total_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and covariance, centring first to avoid catastrophic cancellation with a large mean."""
    if not dim:
        return np.zeros(0), np.zeros((0, 0))
    mean = (
        _sum_over_batches(
            vectors, lambda batch_vectors, weights: weights @ batch_vectors, dim
        )
        / total_weight
    )

    def compute_scatter(batch_vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = batch_vectors - mean
        return ((centred.T * weights) @ centred)[np.triu_indices(dim)]

    upper = np.zeros((dim, dim))
    upper[np.triu_indices(dim)] = (
        _sum_over_batches(vectors, compute_scatter, dim * (dim + 1) // 2) / total_weight
    )
    return mean, upper + np.triu(upper, 1).T


def _sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``batch_fn(vectors, weights)`` element-wise over all batches. Spark merges the per-task partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in filter(len, batches):
            total += batch_fn(
                matrix(batch["vector"]), numbers(batch["weight"]).astype(np.float64)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    partial_sums = map_batches(
        vectors.select("vector", "weight"), sum_partition, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(numbers(totals["cell"]), numbers(totals["total"]), size)


def _decompose(
    total_weight: int,
    mean: np.ndarray,
    covariance: np.ndarray,
    max_components: int | None,
) -> WhiteningTransform:
    variances, eigenvectors = np.linalg.eigh(covariance)
    noise_floor = max(
        MIN_VARIANCE * variances.max(initial=0), _MEAN_NOISE * (mean @ mean)
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:max_components]
    signs = [np.sign(max(eigenvectors[:, index], key=abs)) for index in top_indices]
    return WhiteningTransform(
        total_weight,
        mean,
        eigenvectors[:, top_indices] * signs,
        variances[top_indices],
        float(np.trace(covariance)),
    )
