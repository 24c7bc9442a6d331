"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import embedding_dedup, neighbours, queries
from tablefeed.llm.embedding_dedup import choose_lsh_params, find_near_duplicate_vectors
from tablefeed.llm.neighbours import QuantisedVectors, nearest_neighbours
from tablefeed.llm.statements import EMBEDDING_GROUPS_SQL, TOP_INNER_PRODUCTS_SQL
from tests.llm.corpora import (
    NO_BROADCAST_OR_COALESCE_CONF,
    reference_connected_components,
)
from tests.support import (
    assert_matches_sql,
    configured,
    connect,
    create_df,
    collect_sorted,
)

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [1.0] * 15 + [float("nan")],
    [float("inf")] * 16,
]


def make_clustered_rows():
    """Build clusters with cosine similarities on both sides of 0.93.

    Also includes exact and scaled duplicates, vectors of a different dimension, and invalid vectors.
    """
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 16))
    vectors = centroids[
        np.minimum(rng.integers(0, 20, 300), 11)
    ] + 0.28 * rng.standard_normal((300, 16))
    vectors = [
        *vectors,
        *[vectors[0]] * 30,
        vectors[1] * 1e-20,
        vectors[2] * 1e20,
        *[np.ones(3)] * 4,
    ]
    embeddings = [
        vector.astype(np.float32).tolist() for vector in vectors
    ] + INVALID_VECTORS * 2
    return [
        (index, vector, None if index % 17 == 5 else index % 2)
        for index, vector in enumerate(embeddings)
    ]


def usable(rows):
    return {
        index: np.array(vector)
        for index, vector, _ in rows
        if not any(vector is v for v in INVALID_VECTORS)
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_edges_and_connected_components_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(embedding_dedup, "PIECE_VECTORS", 16)
        monkeypatch.setattr(embedding_dedup, "BUCKET_VECTORS", 4)
    rows = make_clustered_rows()
    normed = {
        index: vector / np.linalg.norm(vector) for index, vector in usable(rows).items()
    }
    groups = {
        index: (rows[index][2], len(normed[index]))
        for index in normed
        if rows[index][2] is not None
    }
    edges = [
        (a, b)
        for a in groups
        for b in groups
        if a != b and groups[a] == groups[b] and normed[a] @ normed[b] >= 0.93
    ]
    component_ids = reference_connected_components(range(len(rows)), edges)
    expected = [
        (i, sum(a == i for a, _ in edges), component_ids[i], component_ids[i] == i)
        for i in range(len(rows))
    ]
    df = create_df(spark, SCHEMA, [*rows, rows[0], (None, rows[0][1], 0)]).withColumn(
        "vector", F.lit("other")
    )
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF if is_large else {}):
        assert (
            collect_sorted(find_near_duplicate_vectors(df, 0.93, "label")) == expected
        )


def test_lsh_params_scale_with_group_size_and_bound_false_negative_rate():
    lsh_params = [
        choose_lsh_params(num_vectors, 0.93, 1e-6) for num_vectors in (10, 10**5, 10**9)
    ]
    assert [bits for bits, _ in lsh_params] == [4, 10, 23]
    assert all(
        (1 - (1 - np.arccos(0.93) / np.pi) ** bits) ** tables <= 1e-6
        for bits, tables in lsh_params
    )


@pytest.mark.parametrize("length", [3, 64, 1100])
def test_quantised_vectors_tightly_bound_exact_inner_products(length):
    rng = np.random.default_rng(length)
    left, right = (
        rng.standard_normal((40, length)) * 10.0 ** rng.integers(-20, 20, (40, 1))
        for _ in range(2)
    )
    lower, upper = QuantisedVectors.of(left).bounds(QuantisedVectors.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.06 * np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    ).all()


@pytest.mark.parametrize("components", [2**20, 1])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", components)
    rows = make_clustered_rows()
    vectors, expected = usable(rows), []
    for query_id in (index for index in vectors if index % 2 == 0):
        candidates = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        scores = sorted(
            (-(vectors[vec_id] * vectors[query_id]).sum(), vec_id)
            for vec_id in candidates
        )[:20]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores, 1)
        ]
    df = create_df(spark, SCHEMA, [*rows, rows[0], (None, rows[0][1], 0)]).withColumn(
        "score", F.lit("other")
    )
    assert (
        collect_sorted(nearest_neighbours(df.where(F.col("vec_id") % 2 == 0), df, 20))
        == expected
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write an embeddings table with synthetic duplicates and return its directory and vectors.

    It has pairs with cosine similarities on both sides of 0.93, more near-duplicates than fit in a
    candidate list, and the same number of exact duplicates.
    """
    rng = np.random.default_rng(1)
    data_dir = tmp_path_factory.mktemp("planted")
    base = rng.standard_normal((2500, 64))
    near_dups = [
        base[:1000] + 0.38 * rng.standard_normal((1000, 64)),
        base[0] + 1e-4 * rng.standard_normal((300, 64)),
    ]
    vectors = rng.permutation(
        np.concatenate([base, *near_dups, [base[1]] * 300])
    ).astype(np.float32)
    df = create_df(
        spark,
        SCHEMA,
        [(index, vector, 0) for index, vector in enumerate(vectors.tolist())],
    )
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir), vectors.astype(float)


def test_embedding_groups_has_high_recall_and_no_false_positives(spark, planted):
    normed = planted[1] / np.linalg.norm(planted[1], axis=1, keepdims=True)
    expected = (normed @ normed.T >= 0.93).sum(axis=1) - 1
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = np.array(
            collect_sorted(
                queries.embedding_groups(spark, planted[0]), "vec_id", "n_links"
            )
        )[:, 1]
    assert (actual <= expected).all() and (actual == expected)[expected > 1].all()
    assert actual[expected == 1].mean() >= 0.99 and (expected == 1).sum() > 1000


def test_top_inner_products_is_exact_across_tiles_with_many_duplicates(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PACK_VECTORS", 100)
    vectors, expected = planted[1], []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21].tolist()
            if vec_id != query_id
        ][:20]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted(queries.top_inner_products(spark, planted[0])) == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, SCHEMA, [])
    df = create_df(spark, SCHEMA, [(1, [1.0], 0)])
    assert collect_sorted(find_near_duplicate_vectors(empty_df, 0.9)) == []
    assert [
        collect_sorted(nearest_neighbours(*dfs, 3))
        for dfs in ((empty_df, df), (df, empty_df), (df, df))
    ] == [[]] * 3


def test_queries_match_reference_sql(spark, sample_tables):
    assert (
        assert_matches_sql(
            queries.embedding_groups(spark, sample_tables),
            EMBEDDING_GROUPS_SQL,
            sample_tables,
        )
        > 0
    )
    with connect(sample_tables) as connection:
        expected = sorted(connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall())
    assert collect_sorted(queries.top_inner_products(spark, sample_tables)) == [
        pytest.approx(row) for row in expected
    ]
