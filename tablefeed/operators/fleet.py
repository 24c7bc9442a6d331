"""Publish for thousands of consumers in a single job instead of one stream per consumer.

Catch-up and repair both take three steps: look up the consumers' positions, build the messages, and
record the messages that were published. ``rows`` is always a DataFrame from
:func:`tablefeed.operators.rows.to_timed_rows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.digests import summable_digest
from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import as_long, from_ms
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    RECORD_KEY,
    get_current_records,
    coalesce_offset,
    with_committed_offset,
)
from tablefeed.operators.messages import to_json_messages
from tablefeed.operators.recovery import rows_in_windows, prefilter_by_windows
from tablefeed.operators.windows import (
    explode_windows,
    with_window_bounds,
    with_due_windows,
)
from tablefeed.plans.groups import explode_range, get_top_row_per_key
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.numbering import number_within_groups
from tablefeed.plans.running import with_previous_row


def get_restart_points(
    consumers: DataFrame, puts: DataFrame, repairs: DataFrame, clock_ms: int
) -> DataFrame:
    """Return the consumers with ``due_windows`` to read, with the ``start_ms`` and ``after`` offset to resume from.

    The next window starts ``jump_s`` after the start of the latest recorded one, so overlapping and gapped
    windows stay aligned across restarts. A consumer with no ledger record uses its configured start.
    """
    latest_record = F.max_by(
        F.struct("window_start_ms", "end_offset"), F.struct("end_offset", "put_id")
    )
    positions = puts.groupBy(*CONSUMER_KEY).agg(
        latest_record.alias("newest"), F.max("put_id").alias("last_put_id")
    )
    next_start_ms = F.col("newest.window_start_ms") + 1000 * as_long(F.col("jump_s"))
    restart_points = _with_repair_offsets(
        consumers.join(positions, list(CONSUMER_KEY), "left"), repairs
    ).withColumns(
        {
            "start_ms": F.coalesce(next_start_ms, "start_ms"),
            "after": F.greatest(coalesce_offset("newest.end_offset"), "_repaired"),
            "last_put_id": F.coalesce("last_put_id", F.lit(-1)),
        }
    )
    return with_due_windows(restart_points.drop("newest", "_repaired"), clock_ms).where(
        F.col("due_windows") > 0
    )


def build_catch_up_messages(
    restart_points: DataFrame,
    rows: DataFrame,
    clock_ms: int,
    condition: Column | None = None,
) -> DataFrame:
    """Build the messages for every due window, with ``window_id`` relative to the consumer's restart point.

    ``condition`` optionally filters (row, window) pairs and may reference row, window and consumer columns.
    """
    grid = WindowGrid.from_columns()
    span_end = grid.end_of(F.col("due_windows") - 1).alias("window_end_ms")
    due_rows = prefilter_by_windows(
        rows,
        restart_points.select(
            "table_name", F.col("start_ms").alias("window_start_ms"), span_end
        ),
    )
    candidates = lookup_join(due_rows, restart_points, ["table_name"], "row_id")
    windowed = with_window_bounds(
        explode_windows(
            candidates, F.col("row_time"), grid, F.lit(0), F.col("due_windows")
        ),
        grid,
    )
    filtered = windowed if condition is None else windowed.where(condition)
    return _build_numbered_messages(
        filtered, ["window_id", "window_start_ms"], clock_ms
    )


def build_catch_up_puts(
    restart_points: DataFrame, messages: DataFrame, clock_ms: int
) -> DataFrame:
    """Build one put for every due window after the restart points, including empty windows.

    Only non-empty windows are sorted. Empty windows are gap-filled afterwards: they take the start
    offset of the next non-empty window, or the batch's end offset if there is none.
    """
    non_empty_windows = messages.groupBy(*CONSUMER_KEY, "window_id").agg(
        F.max("row_offset").alias("end_offset"),
        F.sum(summable_digest()).alias("digest"),
    )
    end_sentinels = restart_points.select(
        *CONSUMER_KEY, F.col("due_windows").alias("window_id")
    )
    boundaries = non_empty_windows.unionByName(end_sentinels, allowMissingColumns=True)
    batch_end_offsets = messages.groupBy(*CONSUMER_KEY).agg(
        F.max("row_offset").alias("_batch_end")
    )
    batches = restart_points.join(batch_end_offsets, list(CONSUMER_KEY), "left")
    runs = lookup_join(
        with_previous_row(boundaries, CONSUMER_KEY, "window_id", ["end_offset"]),
        batches,
        CONSUMER_KEY,
        "window_id",
    )

    run_start = F.coalesce(F.col("previous.window_id") + 1, F.lit(0))
    window_id = F.col("window_id")
    run_length = F.least(window_id + 1, "due_windows") - run_start
    start_offset = F.coalesce("previous.end_offset", "after")
    batch_end = F.coalesce("_batch_end", "after")
    has_rows = run_start + F.col("_step") == window_id
    puts = explode_range(
        runs, [*CONSUMER_KEY, "window_id"], run_length, "_step"
    ).withColumns(
        {
            "window_id": run_start + F.col("_step"),
            "put_id": F.col("last_put_id") + 1 + run_start + F.col("_step"),
            "start_offset": start_offset,
            "end_offset": F.when(has_rows, F.col("end_offset")).otherwise(start_offset),
            "digest": F.when(has_rows, F.col("digest")).otherwise(0),
            "batch_start_offset": F.col("after"),
            "batch_end_offset": batch_end,
            "committed_offset": batch_end,
            "written_at": from_ms(clock_ms),
        }
    )
    return with_window_bounds(puts, WindowGrid.from_columns()).drop("window_id")


def get_repair_points(
    consumers: DataFrame, puts: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Return each configured consumer's ``topic``, and its highest assigned offset as ``after``."""
    end_offsets = (
        get_current_records(puts)
        .groupBy(*CONSUMER_KEY)
        .agg(F.max("end_offset").alias("_end"))
    )
    repair_points = _with_repair_offsets(
        consumers.join(end_offsets, list(CONSUMER_KEY)), repairs
    )
    return repair_points.select(
        *CONSUMER_KEY, "topic", F.greatest("_end", "_repaired").alias("after")
    )


def find_missed_rows(
    repair_points: DataFrame,
    puts: DataFrame,
    commits: DataFrame,
    rows: DataFrame,
    delivered: DataFrame,
) -> DataFrame:
    """Return the rows in committed windows that are missing from the consumer's topic, deduplicated per consumer.

    ``delivered`` contains the ``topic`` and ``row_id`` of each delivered message.
    """
    records = get_current_records(
        puts.select(*RECORD_KEY, "window_end_ms", "end_offset", "put_id")
    )
    committed = with_committed_offset(records, commits, "window_start_ms").where(
        F.col("end_offset") <= F.col("commit")
    )
    expected_windows = lookup_join(
        committed.select(*RECORD_KEY, "window_end_ms"),
        repair_points,
        CONSUMER_KEY,
        "window_start_ms",
    )
    delivered_keys = delivered.select("topic", "row_id").distinct()
    missed_rows = rows_in_windows(rows, expected_windows).join(
        delivered_keys, ["topic", "row_id"], "left_anti"
    )
    output_columns = [
        *RECORD_KEY,
        "window_end_ms",
        "topic",
        "after",
        "row_time",
        "row_id",
        "row",
    ]
    return get_top_row_per_key(
        missed_rows.select(*output_columns),
        [*CONSUMER_KEY, "row_id"],
        ["window_start_ms"],
    )


def build_repair_messages(
    missed_rows: DataFrame, repairs: DataFrame, clock_ms: int
) -> DataFrame:
    """Build messages with new offsets for the missed rows that no earlier repair has sent."""
    unsent_rows = missed_rows.join(repairs, [*CONSUMER_KEY, "row_id"], "left_anti")
    return _build_numbered_messages(
        unsent_rows, [], clock_ms, "window_start_ms", "window_end_ms"
    )


def build_late_messages(
    repair_points: DataFrame,
    puts: DataFrame,
    rows: DataFrame,
    sent: DataFrame,
    clock_ms: int,
) -> DataFrame:
    """Build one message with a new offset for each (recorded window, row) pair that is not in ``sent``.

    ``sent`` contains the consumer key, ``window_start_ms`` and ``row_id`` of earlier messages and repairs.
    """
    windows = get_current_records(
        puts.select(*RECORD_KEY, "window_end_ms", "put_id")
    ).drop("put_id")
    windowed_rows = rows_in_windows(
        rows, lookup_join(windows, repair_points, CONSUMER_KEY, "window_start_ms")
    )
    late_rows = windowed_rows.join(sent, [*RECORD_KEY, "row_id"], "left_anti")
    return _build_numbered_messages(
        late_rows, ["window_start_ms"], clock_ms, "window_end_ms"
    )


def _with_repair_offsets(consumers: DataFrame, repairs: DataFrame) -> DataFrame:
    repair_offsets = repairs.groupBy(*CONSUMER_KEY).agg(
        F.max("row_offset").alias("_repaired")
    )
    return consumers.join(repair_offsets, list(CONSUMER_KEY), "left")


def _build_numbered_messages(
    rows: DataFrame, sort_prefix: list[str], clock_ms: int, *extra_columns: str
) -> DataFrame:
    sort_keys = [*sort_prefix, "row_time", "row_id"]
    numbered = number_within_groups(
        rows.select(*CONSUMER_KEY, *sort_keys, *extra_columns, "topic", "after", "row"),
        CONSUMER_KEY,
        sort_keys,
        "_rank",
    )
    numbered = numbered.withColumn("row_offset", F.col("after") + F.col("_rank"))
    return to_json_messages(numbered, clock_ms, *sort_prefix, *extra_columns, "row_id")
