"""Lloyd's k-means on integer-quantised vectors, using only native Spark expressions.

The centroids are embedded in the plan as a literal, so each iteration is a single scan that shuffles only
partial sums per cluster and task. All arithmetic is on integers, so the result is deterministic
regardless of partitioning or task retries.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import floor_div
from tablefeed.functions.json_rows import named
from tablefeed.llm.frames import materialize
from tablefeed.llm.vectors import quantise_vector

Centroids = list[list[int]]

# Whole-stage codegen is limited to plans of up to 100 columns, so longer vectors are summed in blocks.
MAX_SUM_COLUMNS = 64


class ClusteringResult(NamedTuple):
    """K-means output.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance``. The lists are indexed by cluster.
    """

    assignments: DataFrame
    centroids: Centroids
    sizes: list[int]
    inertias: list[int]


def cluster_vectors(
    df: DataFrame,
    clusters: int,
    length: int,
    rounds: int = 10,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Run k-means on vectors of dimension ``length``, quantising each element to ``floor(scale * element)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:id``, in hash order. With fewer
    vectors than ``clusters``, there is one centroid per vector. Each iteration updates a centroid to the
    floored mean of its assigned vectors; an empty cluster keeps its centroid. Distance ties go to the
    lowest cluster index. A final assignment step follows the last iteration.

    A vector is excluded if it is null, has a different length, or has an element that is null, non-finite or
    large enough that a distance could overflow a long. All other rows are used, including duplicates.
    Rows with a null id sort last during initialisation. Other columns are ignored, and empty
    input yields no centroids and no assignments.
    """
    if min(clusters, length, scale) < 1 or rounds < 0:
        raise ValueError(
            "clusters, length and scale must be positive, and rounds not negative"
        )
    vector = named(vector_column)
    point = quantise_vector(
        vector, scale, largest=math.isqrt((2**63 - 1) // length) // 2
    )
    points = df.where(F.size(vector) == length).select(
        named(id_column).alias("vec_id"), point.alias("point")
    )
    points = materialize(points.where(F.col("point").isNotNull()), "points")

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = [
        row.point
        for row in points.orderBy(sample_key.asc_nulls_last(), "point")
        .limit(clusters)
        .collect()
    ]
    for _ in range(rounds):
        centroids, previous_centroids = (
            _update_centroids(points, centroids, length),
            centroids,
        )
        if centroids == previous_centroids:
            break

    nearest = points.select(
        "vec_id", nearest_centroid(F.col("point"), centroids).alias("nearest")
    )
    assignments = materialize(
        nearest.select("vec_id", "nearest.cluster", "nearest.distance"), "clusters"
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(28)"))
    )
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in cluster_stats.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)
    return ClusteringResult(assignments, centroids, sizes, inertias)


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` and ``cluster`` index of an integer vector's nearest centroid."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        diffs = F.zip_with(point, centroid, lambda x, y: x - y)
        distance = F.aggregate(
            diffs, F.lit(0).cast("long"), lambda acc, diff: acc + diff * diff
        )
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    # The optimizer constant-folds the JSON into one literal; a list would create one expression per element.
    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(centroids)), "array<array<long>>"),
            score_centroid,
        )
    )


def _update_centroids(
    points: DataFrame, centroids: Centroids, length: int
) -> Centroids:
    block_size = min(length, MAX_SUM_COLUMNS)
    assigned = points.select(
        "point", nearest_centroid(F.col("point"), centroids)["cluster"].alias("cluster")
    )
    blocks = assigned.withColumn(
        "first", F.explode(F.lit(list(range(0, length, block_size))))
    )
    sums = blocks.groupBy("cluster", "first").agg(
        F.count("*").alias("size"),
        F.expr(
            f"array({', '.join(f'sum(get(point, first + {index}))' for index in range(block_size))})"
        ).alias("sums"),
    )
    means = F.transform(
        F.array_compact("sums"), lambda total: floor_div(total, F.col("size"))
    )
    new_centroids = [list(centroid) for centroid in centroids]
    for cluster, offset, block_means in sums.select(
        "cluster", "first", means
    ).collect():
        new_centroids[cluster][offset : offset + block_size] = block_means
    return new_centroids
