"""Recover rows after a crash from the saved buffers, the ledger and the source tables.

``rows`` is always a DataFrame from :func:`tablefeed.operators.rows.to_timed_rows`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import bound_slot, floor_div, from_ms, time_slot
from tablefeed.functions.json_rows import encode_row
from tablefeed.functions.payloads import integer_member, with_members
from tablefeed.operators.commits import last_batches
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    OFFSET,
    RECORD_KEY,
    get_current_records,
    get_max_commits,
    is_pending,
    coalesce_offset,
    with_committed_offset,
)
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import interval_join, lookup_join
from tablefeed.plans.numbering import CountedGroups
from tablefeed.plans.running import with_preceding_aggregate
from tablefeed.plans.spans import any_of, compute_covering_spans
from tablefeed.plans.staging import pin

# Maximum number of table names to push down as a scan filter. Above this, the join drops the other tables.
MAX_FILTER_TABLES = 200


class Replay(NamedTuple):
    """Replayed messages, and the windows whose current row count differs from the ledger's."""

    messages: DataFrame
    changed_windows: DataFrame


class OpenBatch(NamedTuple):
    """Recovered messages of the open batches, their changed source windows and the requested offset ranges."""

    messages: DataFrame
    changed_windows: DataFrame
    wanted: DataFrame


def prefilter_by_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Drop most timed rows outside the given windows, using predicates that are pushed down to the scan.

    Filters on the windows' time spans, their dates and, up to ``MAX_FILTER_TABLES``, their table names.
    """
    spans = compute_covering_spans(
        windows,
        floor_div(F.col("window_start_ms"), 1000),
        floor_div(F.col("window_end_ms"), 1000),
    )
    bounds = [(from_ms(1000 * low), from_ms(1000 * high)) for low, high in spans]
    rows = rows.where(
        any_of(F.col("row_time").between(low, high) for low, high in bounds)
    )
    if "row_date" in rows.columns:
        rows = rows.where(
            any_of(
                F.col("row_date").between(F.to_date(low), F.to_date(high))
                for low, high in bounds
            )
        )
    table_names = [
        name
        for (name,) in windows.select("table_name")
        .distinct()
        .limit(MAX_FILTER_TABLES + 1)
        .collect()
    ]
    return (
        rows.where(F.col("table_name").isin(table_names))
        if len(table_names) <= MAX_FILTER_TABLES
        else rows
    ).drop("row_date")


def rows_in_windows(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Join each ledger record to the source rows that currently fall within its window."""
    records = pin(records)
    return interval_join(
        prefilter_by_windows(rows, records),
        records,
        ["table_name"],
        at=time_slot(F.col("row_time")),
        low=bound_slot(F.col("window_start_ms")),
        high=bound_slot(F.col("window_end_ms")),
        spread_by="row_id",
    )


def find_offset_gaps(ranges: DataFrame, present_offsets: DataFrame) -> DataFrame:
    """Return the maximal runs of offsets in ``(after, until]`` that are missing from ``present_offsets``.

    Gaps are computed between adjacent present offsets, so the missing offsets are never enumerated.
    """
    nonempty_ranges = ranges.where(F.col("until") > F.col("after")).select(
        *CONSUMER_KEY, "after", "until"
    )
    sentinels = nonempty_ranges.select(
        *CONSUMER_KEY,
        F.explode(F.array("after", F.col("until") + 1)).alias("row_offset"),
    )
    offsets = _filter_to_offset_ranges(
        present_offsets.select(*OFFSET), nonempty_ranges
    ).unionByName(sentinels)
    gap_size = F.col("row_offset") - F.col("_before") - 1
    return (
        with_preceding_aggregate(
            offsets,
            CONSUMER_KEY,
            "row_offset",
            "_before",
            F.max,
            F.col("row_offset"),
            is_sparse=True,
        )
        .where(gap_size > 0)
        .select(
            *CONSUMER_KEY,
            (F.col("_before") + 1).alias("first_offset"),
            (F.col("row_offset") - 1).alias("last_offset"),
            gap_size.alias("offset_count"),
        )
    )


def find_missing_offsets(
    puts: DataFrame, commits: DataFrame, buffered: DataFrame
) -> DataFrame:
    """Return the runs of offsets that a consumer has read but not committed, and that are missing from its buffer."""
    uncommitted_ranges = (
        puts.groupBy(*CONSUMER_KEY)
        .agg(F.max("end_offset").alias("until"))
        .join(get_max_commits(commits), list(CONSUMER_KEY), "left")
        .withColumn("after", coalesce_offset("commit"))
    )
    return find_offset_gaps(uncommitted_ranges, buffered)


def offset_lookup(offsets: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the window that produced each distinct offset, or nulls if none did. The latest put wins on overlap."""
    distinct_offsets = offsets.select(*OFFSET).distinct()
    matched = interval_join(
        distinct_offsets,
        get_current_records(puts).select(
            *RECORD_KEY, "window_end_ms", "start_offset", "end_offset", "put_id"
        ),
        CONSUMER_KEY,
        at=F.col("row_offset"),
        low=F.col("start_offset") + 1,
        high=F.col("end_offset"),
        spread_by="row_offset",
    )
    return get_top_row_per_key(
        matched.unionByName(distinct_offsets, allowMissingColumns=True),
        OFFSET,
        ["put_id"],
    ).select(
        *OFFSET,
        "window_start_ms",
        "window_end_ms",
        (F.col("row_offset") - F.col("start_offset")).alias("position_in_window"),
    )


def replay_windows(records: DataFrame, rows: DataFrame) -> Replay:
    """Re-read the windows of the given records and assign offsets in the same order as the original read.

    Any row inserted or deleted since then shifts the offsets after it, so ``intact`` indicates
    whether the window still has its recorded row count.
    """
    recorded_count = F.col("end_offset") - F.col("start_offset")
    window_groups = CountedGroups.of(
        rows_in_windows(rows.drop("inserted_at"), records), RECORD_KEY
    )
    messages = window_groups.numbered(["row_time", "row_id"], "_rank").withColumns(
        {
            "row_offset": F.col("start_offset") + F.col("_rank"),
            "intact": F.col("group_size") == recorded_count,
            "value": encode_row(F.col("row")),
        }
    )
    changed_windows = (
        records.select(*RECORD_KEY, recorded_count.alias("recorded_rows"))
        .join(
            window_groups.sizes.withColumnRenamed("count", "present_rows"),
            list(RECORD_KEY),
            "left",
        )
        .fillna(0, "present_rows")
        .where(F.col("present_rows") != F.col("recorded_rows"))
    )
    return Replay(messages.drop("_rank", "group_size", "row"), changed_windows)


def replay(puts: DataFrame, commits: DataFrame, rows: DataFrame) -> Replay:
    """Re-read every window that has uncommitted offsets, and keep the rows above the committed offset."""
    pending_records = with_committed_offset(
        _get_offset_ranges(puts), commits, "window_start_ms"
    ).where(is_pending())
    messages, changed_windows = replay_windows(pending_records, rows)
    return Replay(
        messages.where(F.col("row_offset") > F.col("commit")), changed_windows
    )


def merge_replayed(
    buffered: DataFrame, replayed: DataFrame, key_field: str
) -> DataFrame:
    """Fill gaps in the buffers with replayed messages. Buffered rows are never overwritten.

    Compare ``held_id`` with ``replayed_id`` to find offsets where the buffer and the replay disagree.
    """
    in_recorded_range = replayed.where(F.col("row_offset") <= F.col("end_offset"))
    latest_replayed = get_top_row_per_key(
        in_recorded_range.select(*OFFSET, "put_id", "row_id", "value"),
        OFFSET,
        ["put_id"],
    )
    buffered_with_ids = with_members(
        buffered, held_id=integer_member(key_field)
    ).select(*OFFSET, "payload", "held_id")
    origin = (
        F.when(F.col("payload").isNull(), "replayed")
        .when(F.col("row_id").isNull(), "held")
        .otherwise("both")
    )
    return buffered_with_ids.join(latest_replayed, list(OFFSET), "full").select(
        *OFFSET,
        origin.alias("origin"),
        "held_id",
        F.col("row_id").alias("replayed_id"),
        F.coalesce("payload", "value").alias("value"),
    )


def recover_open_batches(
    batch_log: DataFrame,
    commits: DataFrame,
    buffered: DataFrame,
    puts: DataFrame,
    rows: DataFrame,
) -> OpenBatch:
    """Rebuild the uncommitted part of each consumer's last planned batch.

    Buffered rows take precedence. Other offsets are replayed, but only from intact windows: an offset
    that cannot be recovered is omitted rather than sent as null or as the wrong row.
    """
    uncommitted_ranges = (
        last_batches(batch_log)
        .join(get_max_commits(commits), list(CONSUMER_KEY), "left")
        .select(
            *CONSUMER_KEY,
            F.greatest("after", coalesce_offset("commit")).alias("after"),
            "until",
        )
        .where(F.col("until") > F.col("after"))
    )
    overlaps = F.least("end_offset", "until") > F.greatest("start_offset", "after")
    messages, changed_windows = replay_windows(
        lookup_join(
            _get_offset_ranges(puts),
            uncommitted_ranges,
            CONSUMER_KEY,
            "window_start_ms",
        ).where(overlaps),
        rows,
    )
    replayed = messages.where(F.col("intact") & _is_in_offset_range()).select(
        *OFFSET, "put_id", "row_id", "value"
    )
    recovered = (
        _filter_to_offset_ranges(buffered, uncommitted_ranges)
        .join(get_top_row_per_key(replayed, OFFSET, ["put_id"]), list(OFFSET), "full")
        .select(
            *OFFSET,
            F.when(F.col("payload").isNull(), "replayed")
            .otherwise("held")
            .alias("origin"),
            F.when(F.col("payload").isNull(), F.col("row_id")).alias("row_id"),
            F.coalesce("payload", "value").alias("value"),
        )
    )
    return OpenBatch(recovered, changed_windows, uncommitted_ranges)


def _get_offset_ranges(puts: DataFrame) -> DataFrame:
    return get_current_records(
        puts.select(
            *RECORD_KEY, "window_end_ms", "start_offset", "end_offset", "put_id"
        )
    )


def _is_in_offset_range():
    return (F.col("row_offset") > F.col("after")) & (
        F.col("row_offset") <= F.col("until")
    )


def _filter_to_offset_ranges(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    return (
        lookup_join(offsets, ranges, CONSUMER_KEY, "row_offset")
        .where(_is_in_offset_range())
        .drop("after", "until")
    )
