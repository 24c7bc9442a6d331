"""The progress ledger, which maps each consumer's windows to their offset ranges.

A *put* is one write to the ledger. A window may be written more than once; its *record* is the
put with the highest ``put_id``. A *repair* is an offset assigned to a previously missed row.
It falls outside its window's offset range, and the next window's offsets start after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import as_long, floor_div, from_ms
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.running import (
    COUNTER_BLOCK_WIDTH,
    with_asof_aggregate,
    with_preceding_aggregate,
    with_previous_row,
)

CONSUMER_KEY = ("table_name", "group_name")
RECORD_KEY = (*CONSUMER_KEY, "window_start_ms")
OFFSET = (*CONSUMER_KEY, "row_offset")
NO_OFFSET = -1
KEY_DIGITS = 20
PUT_SCHEMA = (
    "put_id bigint, table_name string, group_name string, window_start_ms bigint, window_end_ms bigint, "
    "start_offset bigint, end_offset bigint, batch_start_offset bigint, batch_end_offset bigint, "
    "committed_offset bigint, written_at timestamp_ntz"
)
REPAIR_SCHEMA = (
    "table_name string, group_name string, row_offset bigint, row_id bigint, sent_at timestamp_ntz, "
    "window_id bigint, window_start_ms bigint, window_end_ms bigint, row_digest bigint, receipt string"
)
# Sentinel ``window_id`` and ``window_start_ms`` for a snapshot record, which ends where the first window starts.
SNAPSHOT_WINDOW_ID = -1

# Windows start at least one second apart, so a six-hour block has at most 21,600 records.
_BLOCK_MS = 6 * 3600 * 1000


def coalesce_offset(column: str) -> Column:
    """Replace nulls in an offset column with ``NO_OFFSET`` (-1)."""
    return F.coalesce(column, as_long(NO_OFFSET))


def ledger_key() -> Column:
    """Build the key ``table|group|end offset``, zero-padded so that a consumer's keys sort by offset."""
    return F.concat_ws(
        "|", *CONSUMER_KEY, F.lpad(F.col("end_offset").cast("string"), KEY_DIGITS, "0")
    )


def get_current_records(puts: DataFrame) -> DataFrame:
    """Return the latest put for each consumer and window."""
    return get_top_row_per_key(puts, RECORD_KEY, ["put_id"])


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return each consumer's position: the put with the highest ``end_offset``, with ties broken by ``put_id``."""
    return get_top_row_per_key(puts, CONSUMER_KEY, ["end_offset", "put_id"])


def get_max_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer's highest committed offset as ``commit``. Duplicate and out-of-order commits do not lower it."""
    return commits.groupBy(*CONSUMER_KEY).agg(F.max("committed_offset").alias("commit"))


def with_committed_offset(
    df: DataFrame, commits: DataFrame, spread_by: str
) -> DataFrame:
    """Add the consumer's committed offset to each row as ``commit``, or -1 if it has never committed."""
    joined = lookup_join(df, get_max_commits(commits), CONSUMER_KEY, spread_by, "left")
    return joined.withColumn("commit", coalesce_offset("commit"))


def is_pending() -> Column:
    """Return whether a record covers any offset above its consumer's ``commit``."""
    return F.col("end_offset") > F.greatest("start_offset", "commit")


def get_latest_positions(consumers: DataFrame, puts: DataFrame) -> DataFrame:
    """Return each consumer's latest position, with defaults for consumers that have never run."""
    offset_columns = [
        "end_offset",
        "batch_start_offset",
        "batch_end_offset",
        "committed_offset",
    ]
    return consumers.join(get_latest_puts(puts), list(CONSUMER_KEY), "left").select(
        *CONSUMER_KEY,
        *(coalesce_offset(column).alias(column) for column in offset_columns),
        F.coalesce("window_end_ms", "start_ms").alias("read_until_ms"),
        F.col("put_id").isNull().alias("is_new"),
    )


def find_continuity_breaks(
    puts: DataFrame, consumers: DataFrame, repairs: DataFrame | None = None
) -> DataFrame:
    """Return the records that are not contiguous with the previous record, by offset or by time.

    A positive ``offset_gap`` means offsets that no record or repair covers; a negative one means an overlap.
    ``time_gap_ms`` is null if the consumer's settings are missing.
    """
    records = _subtract_repair_offsets(get_current_records(puts), repairs).select(
        *RECORD_KEY, "start_offset", "end_offset"
    )
    with_previous = with_previous_row(
        records, CONSUMER_KEY, "window_start_ms", ["end_offset"], _BLOCK_MS
    )
    expected_start_ms = F.coalesce(
        F.col("previous.window_start_ms") + 1000 * as_long(F.col("jump_s")), "start_ms"
    )
    return (
        lookup_join(
            with_previous,
            consumers.select(*CONSUMER_KEY, "start_ms", "jump_s"),
            CONSUMER_KEY,
            "window_start_ms",
            "left",
        )
        .select(
            *RECORD_KEY,
            (F.col("start_offset") - coalesce_offset("previous.end_offset")).alias(
                "offset_gap"
            ),
            (F.col("window_start_ms") - expected_start_ms).alias("time_gap_ms"),
        )
        .where((F.col("offset_gap") != 0) | (F.col("time_gap_ms") != 0))
    )


def find_safe_resume_points(
    consumers: DataFrame, puts: DataFrame, repairs: DataFrame | None = None
) -> DataFrame:
    """Find the end of each consumer's contiguous run of ledger records, starting from its first window.

    Each record determines the index and start offset of its successor, and the run ends at the first
    missing successor. This needs no iteration, only a single anti join, regardless of the run's length.
    Repairs between two windows do not break the run. ``safe_offset`` is the end offset of its last window.
    """
    settings = consumers.where(F.col("jump_s") >= 1).select(
        *CONSUMER_KEY, "start_ms", (1000 * as_long(F.col("jump_s"))).alias("jump_ms")
    )
    records = get_current_records(puts)
    elapsed_ms = F.col("window_start_ms") - F.col("start_ms")
    aligned_records = (
        lookup_join(
            _subtract_repair_offsets(records, repairs),
            settings,
            CONSUMER_KEY,
            "window_start_ms",
        )
        .where((elapsed_ms >= 0) & (F.try_mod(elapsed_ms, "jump_ms") == 0))
        .where(F.col("end_offset") >= F.col("start_offset"))
        .withColumn("link", floor_div(elapsed_ms, F.col("jump_ms")))
    )
    join_keys = [*CONSUMER_KEY, "link", "start_offset"]
    expected_next = aligned_records.withColumns(
        {"link": F.col("link") + 1, "start_offset": F.col("end_offset")}
    )
    expected_first = settings.withColumns(
        {"link": as_long(0), "start_offset": as_long(NO_OFFSET), "_repairs": as_long(0)}
    )
    safe_offset = F.min_by(F.col("start_offset") + F.col("_repairs"), "link")
    contiguous_runs = (
        expected_next.select(*join_keys, "_repairs")
        .unionByName(expected_first.select(*join_keys, "_repairs"))
        .join(aligned_records.select(*join_keys), join_keys, "left_anti")
        .groupBy(*CONSUMER_KEY)
        .agg(F.min("link").alias("chain_windows"), safe_offset.alias("safe_offset"))
    )
    return (
        settings.join(contiguous_runs, list(CONSUMER_KEY))
        .join(records.groupBy(*CONSUMER_KEY).count(), list(CONSUMER_KEY), "left")
        .select(
            *CONSUMER_KEY,
            "chain_windows",
            "safe_offset",
            (F.col("start_ms") + F.col("jump_ms") * F.col("chain_windows")).alias(
                "next_start_ms"
            ),
            (F.coalesce("count", F.lit(0)) - F.col("chain_windows")).alias(
                "stray_records"
            ),
        )
    )


def compact_ledger(puts: DataFrame) -> DataFrame:
    """Return the current records, merging consecutive empty windows at the same offset into one row."""
    records = get_current_records(puts).select(
        *RECORD_KEY, "window_end_ms", "start_offset", "end_offset"
    )
    with_previous = with_previous_row(
        records,
        CONSUMER_KEY,
        "window_start_ms",
        ["start_offset", "end_offset"],
        _BLOCK_MS,
    )
    start_offset = F.col("start_offset")
    continues_run = (
        (F.col("end_offset") == start_offset)
        & F.col("previous.start_offset").eqNullSafe(start_offset)
        & F.col("previous.end_offset").eqNullSafe(start_offset)
    )
    with_run_starts = with_previous.withColumn(
        "_head", F.when(~continues_run, F.col("window_start_ms"))
    ).drop("previous")
    return (
        with_preceding_aggregate(
            with_run_starts,
            CONSUMER_KEY,
            "window_start_ms",
            "_run",
            F.max,
            F.col("_head"),
            _BLOCK_MS,
        )
        .groupBy(
            *CONSUMER_KEY,
            F.coalesce("_head", "_run").alias("_first"),
            "start_offset",
            "end_offset",
        )
        .agg(
            F.max_by("window_end_ms", "window_start_ms").alias("window_end_ms"),
            F.count("*").alias("window_count"),
        )
        .withColumnRenamed("_first", "window_start_ms")
        .select(
            *RECORD_KEY, "window_end_ms", "start_offset", "end_offset", "window_count"
        )
    )


def prune_ledger(puts: DataFrame, commits: DataFrame, keep_from_ms: int) -> DataFrame:
    """Keep the records that are recent or may be needed for a restart or replay, each with its retention ``reason``."""
    records = get_current_records(puts)
    positions = (
        get_latest_puts(records)
        .select(*CONSUMER_KEY, F.col("window_start_ms").alias("_position"))
        .join(get_max_commits(commits), list(CONSUMER_KEY), "left")
        .withColumn("commit", coalesce_offset("commit"))
    )
    retention_reason = (
        F.when(F.col("window_start_ms") == F.col("_position"), "position")
        .when(is_pending(), "pending")
        .when(F.col("written_at") >= from_ms(keep_from_ms), "recent")
    )
    return (
        lookup_join(records, positions, CONSUMER_KEY, "window_start_ms")
        .select(*puts.columns, retention_reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def find_rewind_cutoffs(
    puts: DataFrame, commits: DataFrame, target_ms: int
) -> DataFrame:
    """Return each consumer's cutoff for a rewind to ``target_ms``, with counts of the dropped windows and offsets.

    The cutoff is the first window that ends at or after ``target_ms``. Consumers with no such window are omitted.
    """
    records = get_current_records(
        puts.select(
            *RECORD_KEY, "window_end_ms", "start_offset", "end_offset", "put_id"
        )
    )
    resume_points = (
        records.where(F.col("window_end_ms") >= target_ms)
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.min("window_start_ms").alias("resume_ms"),
            F.min_by("start_offset", "window_start_ms").alias("resume_offset"),
        )
    )
    return (
        lookup_join(records, resume_points, CONSUMER_KEY, "window_start_ms")
        .where(F.col("window_start_ms") >= F.col("resume_ms"))
        .groupBy(*CONSUMER_KEY, "resume_ms", "resume_offset")
        .agg(
            F.count("*").alias("dropped_windows"),
            F.sum(
                F.greatest(F.col("end_offset") - F.col("start_offset"), F.lit(0))
            ).alias("dropped_offsets"),
        )
        .join(get_max_commits(commits), list(CONSUMER_KEY), "left")
        .withColumn("new_commit", F.least("resume_offset", coalesce_offset("commit")))
        .drop("commit")
    )


def rewind_ledger(puts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the records that start before their consumer's cutoff. Consumers without a cutoff keep all records."""
    with_cutoffs = lookup_join(
        puts,
        cutoffs.select(*CONSUMER_KEY, "resume_ms"),
        CONSUMER_KEY,
        "window_start_ms",
        "left",
    )
    retained_puts = with_cutoffs.where(
        F.col("resume_ms").isNull() | (F.col("window_start_ms") < F.col("resume_ms"))
    )
    return get_current_records(retained_puts.select(*puts.columns))


def rewind_commits(commits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each consumer's ``committed_offset`` after applying the rewind cutoffs."""
    joined = get_max_commits(commits).join(cutoffs, list(CONSUMER_KEY), "full")
    return joined.select(
        *CONSUMER_KEY, F.coalesce("new_commit", "commit").alias("committed_offset")
    )


def _subtract_repair_offsets(
    records: DataFrame, repairs: DataFrame | None
) -> DataFrame:
    """Add the number of preceding repairs as ``_repairs`` and subtract it from each record's offsets."""
    if repairs is None:
        return records.withColumn("_repairs", as_long(0))
    repair_columns = {"start_offset": F.col("row_offset") - 1, "_repairs": as_long(1)}
    repair_offsets = repairs.select(*OFFSET).distinct().withColumns(repair_columns)
    with_repair_counts = with_asof_aggregate(
        records,
        repair_offsets,
        CONSUMER_KEY,
        "start_offset",
        "_repairs",
        F.sum,
        COUNTER_BLOCK_WIDTH,
    )
    adjusted_offsets = {
        name: F.col(name) - F.col("_repairs") for name in ("start_offset", "end_offset")
    }
    return with_repair_counts.fillna(0, "_repairs").withColumns(adjusted_offsets)
