"""Filter source rows by time and normalize them to the common schema that the operators expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablefeed.functions.instants import from_ms, to_utc_time
from tablefeed.functions.json_rows import encode_row, named
from tablefeed.settings import validate_minimum


def get_utc_time(rows: DataFrame, time_column: str) -> Column:
    """Return a table's time column as a UTC timestamp."""
    return to_utc_time(named(time_column), _get_column_type(rows, time_column))


def filter_time_range(
    rows: DataFrame, time_column: str, start_ms: int, end_ms: int
) -> DataFrame:
    """Return the rows between two timestamps, both inclusive and floored to whole seconds.

    The column is compared directly with literals of its own type to allow predicate pushdown.
    """
    validate_minimum("the lower bound", start_ms, 0)
    validate_minimum("the upper bound", end_ms, 0)
    bounds_s = (start_ms // 1000, end_ms // 1000)
    if isinstance(_get_column_type(rows, time_column), TimestampType):
        return rows.where(
            named(time_column).between(
                *(F.timestamp_seconds(F.lit(s)) for s in bounds_s)
            )
        )
    return rows.where(
        get_utc_time(rows, time_column).between(*(from_ms(1000 * s) for s in bounds_s))
    )


def filter_before_or_null_time(
    rows: DataFrame, time_column: str, cutoff_ms: int
) -> DataFrame:
    """Return rows whose time is null or before ``cutoff_ms`` (floored to a second), which no window from the cutoff on covers."""
    if isinstance(_get_column_type(rows, time_column), TimestampType):
        is_before = named(time_column) < F.timestamp_seconds(F.lit(cutoff_ms // 1000))
    else:
        is_before = get_utc_time(rows, time_column) < from_ms(cutoff_ms // 1000 * 1000)
    return rows.where(named(time_column).isNull() | is_before)


def to_row_struct(rows: DataFrame) -> Column:
    """Combine all of a table's columns into one struct."""
    return F.struct(*map(named, rows.columns))


def rows_to_json(
    rows: DataFrame,
    *passthrough_columns: str,
    columns: Sequence[str] | None = None,
    name: str = "value",
) -> DataFrame:
    """Serialize each row, or only the given ``columns``, as a JSON object alongside ``passthrough_columns``."""
    row_struct = (
        to_row_struct(rows) if columns is None else F.struct(*map(named, columns))
    )
    return rows.select(
        *map(named, passthrough_columns), encode_row(row_struct).alias(name)
    )


def to_timed_rows(
    rows: DataFrame,
    time_column: str,
    key_column: str,
    inserted_column: str,
    date_column: str | None = None,
) -> DataFrame:
    """Normalize source tables that share a schema, identified by ``table_name``, for use by the operators.

    The result has ``table_name``, ``row_id`` (the primary key), ``row_time`` (the window column),
    ``inserted_at`` (when the row became visible) and ``row`` (all columns). Columns that an operator
    does not use are pruned from the scan. ``date_column`` names a partition column with the UTC date
    of each row's time. It becomes ``row_date``, which recovery uses for partition pruning.
    """
    partition_columns = [named(date_column).alias("row_date")] if date_column else []
    return rows.select(
        "table_name",
        named(key_column).alias("row_id"),
        get_utc_time(rows, time_column).alias("row_time"),
        get_utc_time(rows, inserted_column).alias("inserted_at"),
        to_row_struct(rows.drop(date_column) if date_column else rows).alias("row"),
        *partition_columns,
    )


def filter_timed_rows(rows: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return the timed rows from ``start_ms`` (inclusive) to ``end_ms`` (exclusive)."""
    return rows.where(
        (F.col("row_time") >= from_ms(start_ms)) & (F.col("row_time") < from_ms(end_ms))
    )


def _get_column_type(rows: DataFrame, column: str):
    return rows.select(named(column)).schema[0].dataType
