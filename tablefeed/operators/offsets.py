"""Assign offsets to rows, and slice or chunk a feed by offset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import floor_div
from tablefeed.functions.json_rows import encode_row, named
from tablefeed.operators.ledger import NO_OFFSET
from tablefeed.operators.windows import assign_windows, with_window_bounds
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.numbering import number_rows
from tablefeed.plans.running import with_preceding_aggregate
from tablefeed.settings import Windows

_WINDOWS_PER_TASK = 1_000_000


def assign_offsets(
    windowed: DataFrame,
    time_column: str,
    key_columns: Sequence[str] = (),
    after: int = NO_OFFSET,
) -> DataFrame:
    """Assign a consecutive ``row_offset`` to each windowed row, starting at ``after + 1``.

    Rows are ordered by window, time, the key columns and then all other columns. Only identical rows
    tie, so offsets are deterministic across reads even when the table has no key. With a key, rows are
    range-partitioned by window, time and key only, which keeps full rows out of the range sample.
    """
    leading_columns = ["window_id", time_column, *key_columns]
    tiebreakers = [
        to_sortable_column(field)
        for field in windowed.schema
        if field.name not in leading_columns
    ]
    sort_columns = list(map(named, leading_columns))
    if key_columns:
        return number_rows(
            windowed, sort_columns, "row_offset", after + 1, ties=tiebreakers
        )
    return number_rows(windowed, [*sort_columns, *tiebreakers], "row_offset", after + 1)


def to_sortable_column(field: StructField) -> Column:
    """Return the field's column, encoded as JSON if its type is not sortable."""
    return (
        named(field.name)
        if _is_sortable(field.dataType)
        else encode_row(F.struct(named(field.name)))
    )


def count_per_window(
    windowed: DataFrame, window_ids: range, **measures: Column
) -> DataFrame:
    """Compute ``row_count`` and the sums of any extra ``measures`` for each of ``window_ids``, including empty windows."""
    measures = {"row_count": F.lit(1), **measures}
    all_windows = windowed.sparkSession.range(
        window_ids.start,
        window_ids.stop,
        numPartitions=1 + len(window_ids) // _WINDOWS_PER_TASK,
    )
    return (
        windowed.select(
            "window_id", *(measure.alias(name) for name, measure in measures.items())
        )
        .union(all_windows.select("id", *(F.lit(0).alias(name) for name in measures)))
        .groupBy("window_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def with_rows_before(counts: DataFrame) -> DataFrame:
    """Add ``rows_before``, the cumulative ``row_count`` of all preceding windows."""
    return with_preceding_aggregate(
        counts, [], "window_id", "rows_before", F.sum, F.col("row_count")
    ).fillna(0, "rows_before")


def with_offset_range(counts: DataFrame, after: int = NO_OFFSET) -> DataFrame:
    """Add each window's offset range, computed from ``row_count`` and ``rows_before``.

    ``start_offset`` is exclusive and ``end_offset`` is inclusive, so the two are equal
    for an empty window.
    """
    start = after + F.col("rows_before")
    return counts.withColumns(
        {"start_offset": start, "end_offset": start + F.col("row_count")}
    ).drop("rows_before")


def build_window_ledger(
    rows: DataFrame, time_column: str, windows: Windows, window_ids: range
) -> DataFrame:
    """Compute the bounds, ``row_count`` and offset range for each of ``window_ids``, without numbering individual rows."""
    counts = count_per_window(
        assign_windows(rows, time_column, windows, window_ids), window_ids
    )
    return with_offset_range(
        with_window_bounds(with_rows_before(counts), WindowGrid.of(windows))
    )


def ordered_feed(
    feed: DataFrame, sort_columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that the output files are globally ordered when read in sequence."""
    partitioned = (
        feed.repartitionByRange(num_partitions, *sort_columns)
        if num_partitions
        else feed.repartitionByRange(*sort_columns)
    )
    return partitioned.sortWithinPartitions(*sort_columns)


def slice_feed(
    feed: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the rows with ``start < row_offset <= end``. A bound of ``None`` leaves that side unbounded."""
    after_start = feed.where(
        F.col("row_offset") > (NO_OFFSET if start is None else start)
    )
    return after_start if end is None else after_start.where(F.col("row_offset") <= end)


def get_chunk_number(first_offset: Column | int, rows_per_chunk: int) -> Column:
    """Return a row's zero-based chunk number within its batch, given the batch's first offset."""
    return floor_div(F.col("row_offset") - first_offset, rows_per_chunk)


def with_chunk_number(feed: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Add ``chunk_no``, which splits each ``batch_no`` into consecutive chunks. The last chunk may be smaller."""
    first_offsets = feed.groupBy("batch_no").agg(F.min("row_offset").alias("_first"))
    return (
        lookup_join(feed, first_offsets, ["batch_no"], spread_by="row_offset")
        .withColumn("chunk_no", get_chunk_number(F.col("_first"), rows_per_chunk))
        .drop("_first")
    )


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
