"""Test that connected components are complete even when each task processes edges in small batches."""

import random
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablefeed.llm.components import EDGE_SCHEMA, connected_components, rebatch_by_node
from tests.support import create_df, collect_sorted


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40)), st.integers(1, 30), st.integers(1, 9))
def test_rebatch_bounds_batch_size_without_splitting_nodes(
    nodes, input_batch_size, target_batch_size
):
    nodes = sorted(nodes)
    batches = pa.table({"node": pa.array(nodes, pa.int64())}).to_batches(
        input_batch_size
    )
    rebatched = [
        batch["node"].to_pylist()
        for batch in rebatch_by_node(iter(batches), target_batch_size)
    ]
    assert sum(rebatched, []) == nodes
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))
    assert all(
        len(batch) - batch.count(batch[-1]) < 2 * target_batch_size
        for batch in rebatched
    )


def test_finds_components_of_chain_star_and_random_graphs_with_small_batches(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(60), 60)))
    star_edges = [(999, node) for node in range(100, 200)]
    edges = (
        chain_edges
        + star_edges
        + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    )
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            connected_components(create_df(spark, EDGE_SCHEMA, edges), links_at_once=8)
        )
        == expected
    )
