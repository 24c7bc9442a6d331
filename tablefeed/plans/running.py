"""Running aggregates over ordered groups of any size.

A plain ``Window.partitionBy(consumer)`` sends a consumer's whole history to one task. Here each
group is split into blocks by its order column. Blocks are processed in parallel, and only one summary
row per block is aggregated across the group. A sparse order column can produce as many blocks as rows,
so its summaries are split into blocks recursively until few enough remain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablefeed.functions.instants import floor_div
from tablefeed.plans.staging import checkpoint_with_totals

# An aggregate function that can also merge its own partial results: ``F.sum``, ``F.max`` or ``F.min``.
Aggregator = Callable[[str], Column]

# Block width for order columns that increment by one, such as offsets and window ids.
COUNTER_BLOCK_WIDTH = 4096
# Maximum number of block summaries per group that one task aggregates for a sparse order column.
CARRIED_BLOCKS = 2**18


def aggregate_by_field(**agg_fns: Aggregator) -> Aggregator:
    """Build a struct aggregator with one function per field, to compute several aggregates in one pass."""
    return lambda name: _StructAggregates(
        {field: agg_fn(f"{name}.{field}") for field, agg_fn in agg_fns.items()}
    )


class _StructAggregates(NamedTuple):
    """Per-field aggregates that act as a single struct column in a ``groupBy`` or over a window."""

    aggregates: dict[str, Column]

    def alias(self, name: str) -> Column:
        return F.struct(
            *(agg_expr.alias(field) for field, agg_expr in self.aggregates.items())
        ).alias(name)

    def over(self, window: WindowSpec) -> Column:
        return F.struct(
            *(
                agg_expr.over(window).alias(field)
                for field, agg_expr in self.aggregates.items()
            )
        )


def with_preceding_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    name: str,
    agg_fn: Aggregator,
    value: Column,
    block_width: int = COUNTER_BLOCK_WIDTH,
    is_sparse: bool = False,
) -> DataFrame:
    """Add the aggregate of ``value`` over all preceding rows in the group, or null if there are none.

    ``order`` is an integer column that is unique within a group, so no block has more than
    ``block_width`` rows. Set ``is_sparse`` if it may have arbitrarily large gaps, as numbers assigned
    by an external system can. The blocks are then counted first.
    """
    values = rows.withColumns(
        {name: value, "_block": floor_div(F.col(order), block_width)}
    )
    return _aggregate_within_blocks(
        values,
        _compute_block_seeds(values, by, name, agg_fn, is_sparse),
        by,
        order,
        name,
        agg_fn,
    )


def with_previous_row(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    block_width: int = COUNTER_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``columns``, like ``lag``."""
    return with_preceding_aggregate(
        rows, by, order, "previous", F.max, F.struct(order, *columns), block_width
    )


def with_asof_aggregate(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    at: str,
    name: str,
    agg_fn: Aggregator,
    block_width: int,
) -> DataFrame:
    """Add to each probe row the aggregate of column ``name`` over its group's strictly earlier events.

    Probes and events share the integer column ``at``, which may have duplicates. They are unioned into
    one timeline instead of joined pairwise, so the cost is linear in both. Only events in blocks that
    contain a probe are sorted; the rest contribute through their block's summary.
    """
    block = floor_div(F.col(at), block_width).alias("_block")
    probe_rows = probes.select(*by, at, block, F.lit(True).alias("_asked"))
    event_rows = events.select(*by, at, block, name)
    probed_block_events = event_rows.join(
        probe_rows.select(*by, "_block").distinct(), [*by, "_block"], "left_semi"
    )
    timeline = (
        probe_rows.unionByName(probed_block_events, allowMissingColumns=True)
        .groupBy(*by, "_block", at)
        .agg(agg_fn(name).alias(name), F.max("_asked").alias("_asked"))
    )
    seeds = _compute_block_seeds(
        probe_rows.unionByName(event_rows, allowMissingColumns=True), by, name, agg_fn
    )
    aggregated = _aggregate_within_blocks(timeline, seeds, by, at, name, agg_fn)
    return probes.join(aggregated.where("_asked").drop("_asked"), [*by, at], "left")


def _compute_block_seeds(
    values: DataFrame,
    by: Sequence[str],
    name: str,
    agg_fn: Aggregator,
    is_sparse: bool = False,
) -> DataFrame:
    """Compute each block's seed row, which holds the aggregate of all preceding blocks."""
    summaries = values.groupBy(*by, "_block").agg(agg_fn(name).alias(name))
    has_too_many_blocks = False
    if is_sparse:
        summaries, stats = checkpoint_with_totals(
            summaries, count=F.count("*"), low=F.min("_block"), high=F.max("_block")
        )
        has_too_many_blocks = (
            min(stats["count"], stats["high"] - stats["low"]) > CARRIED_BLOCKS
        )
    if has_too_many_blocks:
        inner_blocks = summaries.withColumnRenamed("_block", "_inner")
        seeds = with_preceding_aggregate(
            inner_blocks,
            by,
            "_inner",
            name,
            agg_fn,
            F.col(name),
            CARRIED_BLOCKS,
            is_sparse,
        )
        seeds = seeds.withColumnRenamed("_inner", "_block")
    else:
        seeds = summaries.withColumn(name, agg_fn(name).over(_earlier(by, "_block")))
    return seeds.where(F.col(name).isNotNull())


def _aggregate_within_blocks(
    values: DataFrame,
    seeds: DataFrame,
    by: Sequence[str],
    order: str,
    name: str,
    agg_fn: Aggregator,
) -> DataFrame:
    """Compute the running aggregate within each block. Seed rows have a null ``order``, so they sort first."""
    return (
        values.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, agg_fn(name).over(_earlier([*by, "_block"], order)))
        .where(F.col(order).isNotNull())
        .drop("_block")
    )


def _earlier(by: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(F.asc_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
