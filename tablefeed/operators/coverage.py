"""Delivery coverage of source rows: which were sent, which are pending, and which will never be sent.

``rows`` is always a DataFrame from :func:`tablefeed.operators.rows.to_timed_rows`. Rows are
pre-aggregated per time slot before being joined to consumers, so the join cost of a high-volume
table or a bulk load depends on its time span rather than its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import bound_slot, from_ms, time_slot
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    RECORD_KEY,
    get_current_records,
    get_max_commits,
    get_latest_positions,
    coalesce_offset,
)
from tablefeed.operators.recovery import rows_in_windows
from tablefeed.operators.windows import with_due_windows
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.running import with_asof_aggregate

_SLOTS_PER_HOUR = 2 * 3600


def delay_gate(consumers: DataFrame, rows: DataFrame, clock_ms: int) -> DataFrame:
    """Count each consumer's windows whose delay has elapsed, and its released and waiting rows.

    A row in both a released and an unreleased window is included in both row counts.
    """
    consumer_windows = with_due_windows(consumers, clock_ms)
    visible_rows = rows.where(
        (F.col("inserted_at") <= from_ms(clock_ms)) & F.col("row_time").isNotNull()
    )
    first_window, last_window, due_windows = map(
        F.col, ("_first", "_last", "due_windows")
    )
    is_in_window = first_window <= last_window
    weights = {
        "released_rows": is_in_window & (first_window < due_windows),
        "waiting_rows": is_in_window & (last_window >= due_windows),
    }
    return _sum_row_weights(consumer_windows, visible_rows, weights).select(
        *CONSUMER_KEY,
        "due_windows",
        WindowGrid.from_columns().release_of(due_windows).alias("next_release_ms"),
        *weights,
    )


def feed_coverage(consumers: DataFrame, rows: DataFrame, clock_ms: int) -> DataFrame:
    """Count each consumer's source rows by mutually exclusive delivery status, along with the total ``messages``."""
    first_window, last_window, due_windows = map(
        F.col, ("_first", "_last", "due_windows")
    )
    is_started = last_window >= 0
    send_count = F.when(
        is_started,
        F.greatest(F.least(last_window, due_windows - 1) - first_window + 1, F.lit(0)),
    )
    weights = {
        "no_time": F.col("slot").isNull(),
        "before_start": ~is_started,
        "sent_once": send_count == 1,
        "sent_repeatedly": send_count > 1,
        "waiting": (send_count == 0) & (first_window <= last_window),
        "in_gap": (send_count == 0) & (first_window > last_window),
        "messages": send_count,
    }
    return _sum_row_weights(
        with_due_windows(consumers, clock_ms), rows, weights
    ).select(*CONSUMER_KEY, *weights)


def consumer_lag(
    consumers: DataFrame,
    puts: DataFrame,
    commits: DataFrame,
    rows: DataFrame,
    clock_ms: int,
) -> DataFrame:
    """Return each consumer's lag in uncommitted offsets, milliseconds and unread rows."""
    # Negate the time slot so that rows later than a position precede it in the as-of aggregate.
    unread = rows.where(F.col("row_time") <= from_ms(clock_ms)).select(
        "table_name",
        (-time_slot(F.col("row_time"))).alias("_ago"),
        F.lit(1).alias("unread_rows"),
    )
    # Window ends are inclusive, so rows exactly at the position are unread only for a new consumer.
    positions = get_latest_positions(consumers, puts).withColumn(
        "_ago", F.col("is_new").cast("long") - bound_slot(F.col("read_until_ms"))
    )
    committed_offset = coalesce_offset("commit")
    return (
        with_asof_aggregate(
            positions,
            unread,
            ["table_name"],
            "_ago",
            "unread_rows",
            F.sum,
            _SLOTS_PER_HOUR,
        )
        .join(get_max_commits(commits), list(CONSUMER_KEY), "left")
        .select(
            *CONSUMER_KEY,
            F.col("end_offset").alias("read_offset"),
            committed_offset.alias("committed_offset"),
            F.greatest(F.col("end_offset") - committed_offset, F.lit(0)).alias(
                "uncommitted"
            ),
            (clock_ms - F.col("read_until_ms")).alias("lag_ms"),
            F.coalesce("unread_rows", F.lit(0)).alias("unread_rows"),
        )
    )


def recount_windows(puts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the recorded windows with late or missing rows, for which a replay would assign different offsets."""
    records = get_current_records(puts)
    counts = (
        rows_in_windows(
            rows, records.select(*RECORD_KEY, "window_end_ms", "written_at")
        )
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("present_rows"),
            F.count_if(F.col("inserted_at") > F.col("written_at")).alias("late_rows"),
        )
    )
    return (
        records.select(
            *RECORD_KEY,
            (F.col("end_offset") - F.col("start_offset")).alias("recorded_rows"),
        )
        .join(counts, list(RECORD_KEY), "left")
        .fillna(0, ["present_rows", "late_rows"])
        .withColumn(
            "vanished_rows",
            F.col("recorded_rows") - F.col("present_rows") + F.col("late_rows"),
        )
        .where((F.col("late_rows") != 0) | (F.col("vanished_rows") != 0))
    )


def _sum_row_weights(
    consumers: DataFrame, rows: DataFrame, weights: dict[str, Column]
) -> DataFrame:
    """Add one column per weight expression, summed over the rows of each consumer's table.

    An expression may reference the row's ``slot``, and the ``_first`` and ``_last`` window that contain it.
    """
    grid = WindowGrid.from_columns()
    slot_counts = rows.groupBy(
        "table_name", time_slot(F.col("row_time")).alias("slot")
    ).count()
    sums = (
        lookup_join(slot_counts, consumers, ["table_name"], "slot")
        .withColumns(
            {
                "_first": grid.first_holding(F.col("slot")),
                "_last": grid.last_holding(F.col("slot")),
            }
        )
        .groupBy(*CONSUMER_KEY)
        .agg(
            *(
                F.sum(weight.cast("long") * F.col("count")).alias(name)
                for name, weight in weights.items()
            )
        )
    )
    return consumers.join(sums, list(CONSUMER_KEY), "left").fillna(0, list(weights))
