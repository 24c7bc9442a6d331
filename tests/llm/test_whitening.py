"""Test whitening against a dense eigendecomposition of the full dataset."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import queries
from tablefeed.llm.whitening import whiten
from tests.llm.corpora import NO_BROADCAST_OR_COALESCE_CONF
from tests.support import configured, create_df, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 5 + [None],
    [1.0] * 6 + [None],
    [float("nan")] * 6,
    [float("-inf")] * 6,
    [1.0, 2.0],
]


def reference_whitening(fit_vectors, vectors, num_components):
    eigvals, eigvecs = np.linalg.eigh(np.cov(fit_vectors.T, bias=True))
    eigvals = eigvals[::-1]
    eigvecs = eigvecs[:, ::-1][:, :num_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(num_components)]
    )
    whitened = (
        (vectors - fit_vectors.mean(axis=0))
        @ eigvecs
        / np.sqrt(eigvals[:num_components])
    )
    return whitened, eigvals[:num_components] / eigvals.sum()


@pytest.mark.parametrize(
    ("count_copies", "settings"), [(True, NO_BROADCAST_OR_COALESCE_CONF), (False, {})]
)
def test_matches_reference_with_duplicates_and_large_mean(
    spark, count_copies, settings
):
    rng = np.random.default_rng(0)
    distinct = 1e8 + rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6))
    vectors = np.array([*distinct, *[distinct[0]] * 200])
    with configured(spark, settings):
        result = whiten(
            create_df(spark, SCHEMA, enumerate(vectors.tolist())).repartition(5),
            4,
            count_copies,
        )
        whitened = np.array(
            [row[1] for row in collect_sorted(result.rows, "vec_id", "whitened")]
        )
    expected, variance_ratios = reference_whitening(
        vectors if count_copies else distinct, vectors, 4
    )
    assert whitened == pytest.approx(expected, abs=1e-5)
    assert result.model.explained == pytest.approx(variance_ratios)
    assert (
        result.model.weight == (600 if count_copies else 400)
        and result.identity_error < 1e-9
    )


def test_preserves_all_rows_and_fits_only_valid_vectors(spark):
    valid_vectors = [[1.0] * 6, [3.0] * 6, [3.0] * 6, [1.0] * 6]
    rows = [*zip([0, 1, 1, None], valid_vectors), *enumerate(INVALID_VECTORS, 2)]
    extra_columns = {
        name: F.lit("own") for name in ("whitened", "vector", "weight", "meta.url")
    }
    result = whiten(create_df(spark, SCHEMA, rows).withColumns(extra_columns))
    assert result.rows.columns == ["vec_id", "embedding", *extra_columns]
    low = [pytest.approx(-1)]
    high = [pytest.approx(1)]
    whitened = sorted(
        result.rows.select("vec_id", "whitened").collect(), key=lambda row: row[0] or 0
    )
    assert [row[1] for row in whitened] == [
        low,
        low,
        high,
        high,
        *[None] * len(INVALID_VECTORS),
    ]


def test_whitens_components_with_equal_variance(spark):
    result = whiten(
        create_df(
            spark, SCHEMA, enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
        )
    )
    assert (
        result.model.explained.tolist() == [0.5, 0.5] and result.identity_error < 1e-12
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, vectors):
    result = whiten(create_df(spark, SCHEMA, enumerate(vectors)))
    assert collect_sorted(result.rows, "whitened") == [
        (vector and [],) for vector in vectors
    ]
    assert (len(result.model.variances), result.identity_error) == (0, 0)


def test_query_matches_exact_integer_statistics_and_reference_whitening(
    spark, sample_tables
):
    ids, vectors = zip(
        *collect_sorted(
            queries.table(spark, sample_tables, "embeddings"), "vec_id", "embedding"
        )
    )
    points = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    deviations = ((len(ids) * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    whitened, variance_ratios = reference_whitening(points, points, 8)
    actual = collect_sorted(queries.whitened_components(spark, sample_tables))
    expected_ints = [
        (vec_id, k, len(ids), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for k in range(1, 9)
    ]
    assert [row[:4] for row in actual] == expected_ints
    expected_floats = np.column_stack(
        [whitened.ravel(), np.tile(variance_ratios, len(ids)), np.zeros(len(actual))]
    )
    assert np.array([row[4:] for row in actual]) == pytest.approx(
        expected_floats, abs=1e-9
    )


def test_query_handles_empty_table(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted(queries.whitened_components(spark, str(tmp_path))) == []
