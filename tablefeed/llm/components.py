"""Connected components by star contraction, based on Kiveris et al. (2014).

Edges point from a node to a parent with a smaller id. Each iteration contracts the edges within a task into
stars, then repoints every edge to its smallest grandparent. Path lengths shrink geometrically.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.frames import map_batches
from tablefeed.llm.ragged import numbers
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.staging import pin, checkpoint_with_totals

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame, links_at_once: int = 2**19) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has two id columns, in either order, and may contain duplicates. Each iteration is checkpointed.
    A task holds about ``links_at_once`` edges in memory, regardless of partition size.
    """
    edges = pin(edges.toDF("node", "parent"))
    contract = partial(_contract_edges, most=links_at_once)
    while True:
        # The first contraction leaves at most one edge per node per batch, so hub nodes cannot skew the second.
        edges_by_node = (
            map_batches(edges, contract, EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = pin(map_batches(edges_by_node, contract, EDGE_SCHEMA))
        grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min(edges.parent).alias("grandparent")
        )
        edges, totals = checkpoint_with_totals(
            lookup_join(edges, grandparents, ["parent"], "node", "left"),
            deep=F.count("grandparent"),
        )
        if (
            not totals["deep"]
            and edges.groupBy("node").count().where(F.col("count") > 1).isEmpty()
        ):
            return edges.select("node", F.col("parent").alias("component_id"))
        edges = edges.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert edges to stars, where each non-root node points directly to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := np.flatnonzero(root[src] != root[dst])).size:
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_root := root[root]) != root).any():
            root = next_root
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def rebatch_by_node(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Rebatch edges into tables of about ``most`` rows, splitting only where ``node`` changes."""
    buffer, num_rows = [], 0
    for batch in (
        source[start : start + most]
        for source in batches
        for start in range(0, len(source), most)
    ):
        if (
            num_rows >= most
            and (
                new_node_rows := np.flatnonzero(
                    numbers(batch["node"]) != buffer[-1]["node"][-1].as_py()
                )
            ).size
        ):
            yield pa.Table.from_batches([*buffer, batch[: new_node_rows[0]]])
            buffer = []
            num_rows = 0
            batch = batch[new_node_rows[0] :]
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_node(batches, most):
        nodes, parents = to_star_edges(numbers(edges["node"]), numbers(edges["parent"]))
        yield from pa.table({"node": nodes, "parent": parents}).to_batches(2**16)
