"""Test integer k-means against a NumPy reference implementation, and the query against its reference SQL."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import queries
from tablefeed.llm.clustering import cluster_vectors
from tablefeed.llm.statements import CENTROID_CLUSTERS_SQL
from tests.support import assert_matches_sql, create_df, in_order, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def reference_clusters(rows, num_clusters, num_iterations):
    points = np.floor(64 * np.array([vector for _, vector in rows])).astype(np.int64)
    sort_keys = [
        "z" if vec_id is None else hashlib.sha256(f"1:{vec_id}".encode()).hexdigest()
        for vec_id, _ in rows
    ]
    centroids = np.array(
        [point for _, point in sorted(zip(sort_keys, points.tolist()))[:num_clusters]]
    )
    for iteration in range(num_iterations + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < num_iterations else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    assignments = zip(
        (vec_id for vec_id, _ in rows), nearest.tolist(), distances.min(axis=1).tolist()
    )
    return in_order(assignments), centroids.tolist()


@pytest.mark.parametrize("length", [2, 150])
def test_matches_reference_with_ties_duplicates_and_empty_clusters(spark, length):
    # A small value range causes ties. Duplicates yield identical initial centroids; only the first is assigned vectors.
    vectors = (
        np.random.default_rng(length).integers(-3, 3, (60, length)) / 50
    ).tolist()
    rows = [
        *enumerate([*vectors, *[vectors[0]] * 90]),
        (7, vectors[7]),
        (8, vectors[9]),
        (None, vectors[1]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * (length + 1),
        *([1.0] * (length - 1) + [x] for x in (None, np.nan, np.inf, 1e30)),
    ]
    df = create_df(
        spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 500)]
    ).repartition(3)
    result = cluster_vectors(
        df.withColumns({"point": F.lit("own"), "cluster": F.lit("own")}),
        8,
        length,
        rounds=3,
    )
    assignments, centroids = reference_clusters(rows, 8, 3)
    assert (collect_sorted(result.assignments), result.centroids) == (
        assignments,
        centroids,
    )
    assert (
        result.sizes
        == [sum(row[1] == cluster for row in assignments) for cluster in range(8)]
        and 0 in result.sizes
    )
    assert result.inertias == [
        sum(row[2] for row in assignments if row[1] == cluster) for cluster in range(8)
    ]


def test_centroid_count_is_capped_at_vector_count(spark):
    result = cluster_vectors(
        create_df(spark, SCHEMA, [(5, [-0.01, 1.0])]), clusters=4, length=2
    )
    assert (collect_sorted(result.assignments), result.centroids) == (
        [(5, 0, 0)],
        [[-1, 64]],
    )


def test_query_matches_reference_sql(spark, sample_tables):
    assert (
        assert_matches_sql(
            queries.centroid_clusters(spark, sample_tables),
            CENTROID_CLUSTERS_SQL,
            sample_tables,
        )
        > 0
    )


def test_query_handles_empty_table(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted(queries.centroid_clusters(spark, str(tmp_path))) == []
