"""Assign consecutive row numbers without moving a table, or one large group, to a single partition.

Rows are range-partitioned on the full sort key, so a skewed window or even a single skewed timestamp
is split across partitions. Each partition numbers its own rows, and only the row counts are aggregated.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.plans.staging import pin, checkpoint_with_totals, get_shuffle_partitions

# Groups with at most this many rows are not worth splitting, regardless of the total row count.
SMALL_GROUP = 100_000

# ``monotonically_increasing_id`` stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    first: int = 0,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Number all rows from ``first`` in ascending ``order``. The output partitions follow the same order.

    ``ties`` are tiebreakers for rows that are equal in ``order``. Such rows stay in one partition, so they should be few.
    """
    sorted_rows = _sort_into_partitions(rows, order, ties)
    sizes = dict(sorted_rows.groupBy("_piece").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0) + 1)
            ),
            initial=first,
        )
    )
    return sorted_rows.withColumn(
        name, get_literal_at(offsets, F.col("_piece")) + F.col("_position")
    ).drop("_piece", "_position")


def get_literal_at(values: Sequence[int], index: Column) -> Column:
    """Look up ``index`` in a small list (a few values per task). A literal is cheaper than a join and needs no shuffle."""
    return F.get(
        F.from_json(F.lit(json.dumps(values)), "array<long>"), index.cast("int")
    )


class CountedGroups(NamedTuple):
    """Checkpointed rows, the ``count`` of each group, and the maximum number of rows one task should number."""

    rows: DataFrame
    by: Sequence[str]
    sizes: DataFrame
    share: int
    is_crowded: bool

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str]) -> CountedGroups:
        """Checkpoint ``rows`` and count each group. The columns in ``by`` must not be null."""
        rows = pin(rows)
        sizes, totals = checkpoint_with_totals(
            rows.groupBy(*by).count(), rows=F.sum("count"), largest=F.max("count")
        )
        skew_threshold = max(
            totals["rows"] // get_shuffle_partitions(rows.sparkSession), SMALL_GROUP
        )
        return cls(rows, by, sizes, skew_threshold, totals["largest"] > skew_threshold)

    def numbered(self, order: Sequence[str], name: str) -> DataFrame:
        """Number the rows of each group from 1, and add the group's size as ``group_size``.

        Groups of at most ``share`` rows are numbered with a plain window function. Only skewed
        groups are split across partitions.
        """
        rows, by = self.rows, list(self.by)
        if not self.is_crowded:
            return _number_whole_groups(rows, by, order, name)
        # Safe to broadcast: each skewed group exceeds the average partition size, so there are fewer than partitions.
        skewed_keys = F.broadcast(
            self.sizes.where(F.col("count") > self.share).select(*by)
        )
        non_skewed = _number_whole_groups(
            rows.join(skewed_keys, by, "left_anti"), by, order, name
        )
        return non_skewed.unionByName(
            _number_split_groups(
                rows.join(skewed_keys, by, "left_semi"), by, order, name
            )
        )


def number_within_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Shorthand for :meth:`CountedGroups.numbered` when the group sizes are not needed separately."""
    return CountedGroups.of(rows, by).numbered(order, name)


def _number_whole_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: F.row_number().over(window).cast("long"),
            "group_size": F.count("*").over(full_window),
        }
    )


def _number_split_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number groups that span partitions.

    Each partition boundary adds at most one segment, so fewer than groups + partitions rows are broadcast.
    """
    sorted_rows = _sort_into_partitions(rows, [*by, *order])
    segments = sorted_rows.groupBy(*by, "_piece").agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last")
    )
    window = Window.partitionBy(*by)
    offset = F.sum("_size").over(window.orderBy("_piece")) - F.col("_last")
    offsets = segments.select(
        *by,
        "_piece",
        offset.alias("_shift"),
        F.sum("_size").over(window).alias("group_size"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), [*by, "_piece"])
        .withColumn(name, F.col("_position") + F.col("_shift"))
        .drop("_piece", "_position", "_shift")
    )


def _sort_into_partitions(
    rows: DataFrame, order: Sequence[Column | str], ties: Sequence[Column] = ()
) -> DataFrame:
    """Range-partition and sort rows, adding each row's partition id (``_piece``) and ``_position`` within it.

    The result is checkpointed because range bounds are sampled: recomputing it would produce different
    partitions from those that were counted. Without ``ties``, rows with equal sort keys are distributed
    by their input partition id, which is stable across task retries.
    """
    return pin(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, *([] if ties else ["_origin"]))
        .drop("_origin")
        .sortWithinPartitions(*order, *ties)
        .withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id().bitwiseAND(
                    (1 << _POSITION_BITS) - 1
                ),
            }
        )
    )
