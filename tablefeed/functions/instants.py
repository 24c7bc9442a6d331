"""Exact timestamp arithmetic, independent of the session time zone.

All timestamps are ``timestamp_ntz`` in UTC. Window bounds are whole seconds while row timestamps can
be fractional, so window membership is computed on *slots*: slot ``2 * s`` is exactly second ``s``, and
slot ``2 * s + 1`` is the open interval between that second and the next. Rows in the same slot belong
to the same windows, so they can be pre-aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablefeed.settings import InvalidOption

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_long(value: Column | int) -> Column:
    """Cast a number or column to ``bigint`` to avoid overflow when multiplying seconds."""
    return F.lit(value).cast("long")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity."""
    return -floor_div(-value, divisor)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", as_long(micros), F.expr(_EPOCH))


def from_ms(timestamp_ms: Column | int) -> Column:
    """Convert epoch milliseconds to a timestamp. Constants fold to literals, enabling predicate pushdown."""
    return from_micros(as_long(timestamp_ms) * 1000)


def format_window_bound(timestamp_ms: Column) -> Column:
    """Format a window bound for database queries, as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return from_ms(floor_div(timestamp_ms, 1000) * 1000).cast("string")


def to_utc_time(column: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp column to ``timestamp_ntz`` in UTC."""
    if isinstance(data_type, TimestampType):
        return from_micros(F.unix_micros(column))
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return column.cast("timestamp_ntz")
    raise InvalidOption(
        f"timeColumn must be a timestamp or date, not {data_type.simpleString()}"
    )


def time_slot(timestamp: Column) -> Column:
    """Return the slot that contains a row's timestamp."""
    micros = to_micros(timestamp)
    return floor_div(micros, MICROS_PER_SECOND) + ceil_div(micros, MICROS_PER_SECOND)


def bound_slot(timestamp_ms: Column) -> Column:
    """Return the slot of a window bound after flooring it to a whole second."""
    return 2 * floor_div(timestamp_ms, 1000)
