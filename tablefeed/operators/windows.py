"""Assign rows to time windows and list the windows that are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import from_ms, micros_between, time_slot
from tablefeed.operators.ledger import CONSUMER_KEY
from tablefeed.operators.rows import get_utc_time, filter_time_range
from tablefeed.plans.groups import explode_range
from tablefeed.settings import Windows


def assign_windows(
    rows: DataFrame, time_column: str, windows: Windows, window_ids: range
) -> DataFrame:
    """Emit each row once per window in ``window_ids`` that contains it, adding ``window_id``.

    Tumbling, sliding and gapped windows use the same arithmetic, and none needs a shuffle.
    """
    in_range = filter_time_range(rows, time_column, *windows.span(window_ids))
    return explode_windows(
        in_range,
        get_utc_time(rows, time_column),
        WindowGrid.of(windows),
        F.lit(window_ids.start),
        F.lit(window_ids.stop),
    )


def explode_windows(
    rows: DataFrame,
    event_time: Column,
    grid: WindowGrid,
    start_id: Column,
    stop_id: Column,
) -> DataFrame:
    """Emit each row once per window in ``[start_id, stop_id)`` that contains its non-null ``event_time``."""
    slot = F.col("_slot")
    return (
        rows.withColumn("_slot", time_slot(event_time))
        .withColumns(
            {
                "_first": F.greatest(grid.first_holding(slot), start_id),
                "_last": F.least(grid.last_holding(slot), stop_id - 1),
            }
        )
        .withColumn(
            "window_id",
            F.explode(
                F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last"))
            ),
        )
        .drop("_slot", "_first", "_last")
    )


def with_window_bounds(rows: DataFrame, grid: WindowGrid) -> DataFrame:
    """Add the unfloored start and end bounds of each row's ``window_id``."""
    window_id = F.col("window_id")
    return rows.withColumns(
        {
            "window_start_ms": grid.start_of(window_id),
            "window_end_ms": grid.end_of(window_id),
        }
    )


def has_valid_window_settings() -> Column:
    """Return whether a consumer's window size and slide interval are both at least one second."""
    return (F.col("size_s") >= 1) & (F.col("jump_s") >= 1)


def with_due_windows(consumers: DataFrame, clock_ms: int) -> DataFrame:
    """Keep consumers with valid window settings and add their ``due_windows`` count as of ``clock_ms``."""
    return consumers.where(has_valid_window_settings()).withColumn(
        "due_windows", WindowGrid.from_columns().due_count(clock_ms)
    )


def build_window_schedule(consumers: DataFrame, clock_ms: int) -> DataFrame:
    """Return one row per consumer and due window, including empty windows."""
    windows = explode_range(
        with_due_windows(consumers, clock_ms),
        CONSUMER_KEY,
        F.col("due_windows"),
        "window_id",
    )
    return with_window_bounds(windows, WindowGrid.from_columns())


def late_rows(rows: DataFrame, windows: Windows, window_ids: range) -> DataFrame:
    """Return late-arriving rows, which became visible only after a window containing them was read.

    ``late_us`` is the row's lateness for that window in microseconds, and ``lost`` is true if it
    missed all of its windows.
    """
    grid = WindowGrid.of(windows)
    last_window_id = F.least(
        grid.last_holding(time_slot(F.col("row_time"))), F.lit(window_ids.stop - 1)
    )

    def get_lateness_us(window_id: Column) -> Column:
        return micros_between(from_ms(grid.release_of(window_id)), F.col("inserted_at"))

    return (
        assign_windows(rows, "row_time", windows, window_ids)
        .withColumn("late_us", get_lateness_us(F.col("window_id")))
        .where(F.col("late_us") > 0)
        .select(
            "window_id",
            "row_id",
            "late_us",
            (get_lateness_us(last_window_id) > 0).alias("lost"),
        )
    )
