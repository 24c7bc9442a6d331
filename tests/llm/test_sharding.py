"""Test that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.llm import queries, sharding
from tablefeed.llm.sharding import communication_matrix, shuffle_into_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_long_text
from tests.support import create_df, in_order, get_physical_plan, collect_sorted


def assert_balanced_shard_slots(shard_slots, num_shards):
    base_size, remainder = divmod(len(shard_slots), num_shards)
    assert sorted(shard_slots) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_communication_matrix_preserves_marginals_above_one_billion_rows():
    partition_sizes = np.array([0, 7, 30_000_000_001, 5_000_000_000])
    matrix = communication_matrix(partition_sizes, 7, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == partition_sizes.tolist()
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_communication_matrix_cell_follows_hypergeometric_distribution():
    # The first partition holds two of six rows and a shard samples three. Of the 20 combinations, 4, 12 and 4 include 0, 1 and 2 of them.
    histogram = Counter(
        int(communication_matrix(np.array([2, 4]), 2, seed)[0, 0])
        for seed in range(4000)
    )
    assert [histogram[count] / 4000 for count in range(3)] == pytest.approx(
        [0.2, 0.6, 0.2], abs=0.025
    )


def test_rows_are_shuffled_across_and_within_shards(spark):
    df = spark.range(0, 4000, 1, 5).toDF("doc_id")
    assignments = np.array(collect_sorted(shuffle_into_shards(df, 4, seed=3)))
    assert_balanced_shard_slots(
        [tuple(shard_slot) for shard_slot in assignments[:, 1:].tolist()], 4
    )
    assert np.abs(np.corrcoef(assignments.T) - np.eye(3)).max() < 0.06
    assert abs(np.corrcoef(assignments[:-1, 2], assignments[1:, 2])[0, 1]) < 0.06
    assert collect_sorted(shuffle_into_shards(df, 4, seed=3)) == list(
        map(tuple, assignments.tolist())
    )
    assert collect_sorted(shuffle_into_shards(df, 4, seed=4)) != list(
        map(tuple, assignments.tolist())
    )


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_preserves_edge_case_rows_and_input_columns(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "MATRIX_CELLS", 100)
    rows = [
        (index % 3 or None, text, "own")
        for index, text in enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_long_text()]
        )
    ]
    docs = (
        create_df(spark, "doc_id long, text string, ticket string", rows)
        .withColumn("slot", F.lit("old"))
        .repartition(4)
    )
    sharded_df = shuffle_into_shards(docs, shards)
    assert sharded_df.columns == ["doc_id", "text", "ticket", "shard", "slot"]
    result = collect_sorted(sharded_df)
    assert [row[:3] for row in result] == in_order(rows)
    assert_balanced_shard_slots([row[3:] for row in result], shards)


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_sorted(shuffle_into_shards(create_df(spark, "doc_id long", []), 8))
        == []
    )


def test_query_shards_every_document_without_python_udfs(spark, sample_tables):
    sharded_df = queries.shuffled_shards(spark, sample_tables)
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    texts = collect_sorted(
        queries.table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    rows = collect_sorted(sharded_df)
    assert [row[:3] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_balanced_shard_slots([row[4:6] for row in rows], 8)
