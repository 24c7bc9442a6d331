"""Process offset commits and planned batches, and match them to the windows in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import as_long, micros_between, to_micros
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    NO_OFFSET,
    RECORD_KEY,
    get_current_records,
    coalesce_offset,
    with_committed_offset,
)
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import interval_join
from tablefeed.plans.running import with_preceding_aggregate

BATCH_KEYS = (*CONSUMER_KEY, "batch_no")
_MIN_OFFSET = -(2**63)


def apply_commits(commits: DataFrame) -> DataFrame:
    """Label each commit with its ``outcome``: 'advanced', 'repeated' or 'out_of_order'.

    An out-of-order commit is a no-op, and later commits still apply.
    """
    offset_delta = F.col("committed_offset") - F.col("previous_offset")
    return (
        _with_previous_max_offset(
            commits.select(*CONSUMER_KEY, "commit_seq", "committed_offset")
        )
        .withColumn("previous_offset", F.greatest("_before", as_long(NO_OFFSET)))
        .withColumn(
            "outcome",
            F.when(offset_delta > 0, "advanced")
            .when(offset_delta == 0, "repeated")
            .otherwise("out_of_order"),
        )
        .withColumn("released_offsets", F.greatest(offset_delta, F.lit(0)))
        .drop("_before")
    )


def final_positions(applied_commits: DataFrame) -> DataFrame:
    """Return each consumer's committed offset after all of its commits have been applied."""
    final_offset = F.max(F.greatest("committed_offset", "previous_offset"))
    return applied_commits.groupBy(*CONSUMER_KEY).agg(
        final_offset.alias("committed_offset")
    )


def trim_committed(buffered_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the buffered rows that their consumer has not yet committed."""
    pending = with_committed_offset(buffered_rows, commits, "row_offset").where(
        F.col("row_offset") > F.col("commit")
    )
    return pending.select(*buffered_rows.columns)


def commit_latency(puts: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the first commit that covered each non-empty window, and its latency.

    Each commit newly covers the offsets above the highest earlier commit, up to its own offset.
    These ranges are disjoint, so each window matches at most one commit.
    """
    records = get_current_records(puts).where(
        F.col("end_offset") > F.col("start_offset")
    )
    committed_windows = interval_join(
        records.select(*RECORD_KEY, "end_offset"),
        _with_previous_max_offset(
            commits.select(
                *CONSUMER_KEY, "commit_seq", "committed_offset", "committed_at"
            )
        ),
        CONSUMER_KEY,
        at=F.col("end_offset"),
        low=F.coalesce(F.col("_before") + 1, F.lit(_MIN_OFFSET)),
        high=F.col("committed_offset"),
        spread_by="window_start_ms",
    )
    return records.join(
        committed_windows.select(*RECORD_KEY, "commit_seq", "committed_at"),
        list(RECORD_KEY),
        "left",
    ).select(
        *RECORD_KEY,
        "commit_seq",
        micros_between(F.col("written_at"), F.col("committed_at")).alias("wait_us"),
        (to_micros(F.col("committed_at")) - 1000 * F.col("window_end_ms")).alias(
            "age_us"
        ),
    )


def planned_batches(batch_log: DataFrame) -> DataFrame:
    """Return the deduplicated planned batches, each covering the offset range ``(after, until]``."""
    return batch_log.select(
        *BATCH_KEYS,
        coalesce_offset("start_offset").alias("after"),
        F.col("end_offset").alias("until"),
    ).distinct()


def last_batches(batch_log: DataFrame) -> DataFrame:
    """Return each consumer's last planned batch."""
    return get_top_row_per_key(planned_batches(batch_log), CONSUMER_KEY, ["batch_no"])


def offset_slice(batch_log: DataFrame, buffered_rows: DataFrame) -> DataFrame:
    """Assign buffered rows to planned batches by offset, with all newer rows in one open batch per consumer."""
    max_offsets = buffered_rows.groupBy(*CONSUMER_KEY).agg(
        F.max("row_offset").alias("_newest")
    )
    open_batches = max_offsets.join(
        last_batches(batch_log), list(CONSUMER_KEY), "left"
    ).select(
        *CONSUMER_KEY,
        F.coalesce(F.col("batch_no") + 1, F.lit(0)).alias("batch_no"),
        coalesce_offset("until").alias("after"),
        F.col("_newest").alias("until"),
    )
    return interval_join(
        buffered_rows,
        planned_batches(batch_log).unionByName(open_batches),
        CONSUMER_KEY,
        at=F.col("row_offset"),
        low=F.col("after") + 1,
        high=F.col("until"),
        spread_by="row_offset",
    ).select(*BATCH_KEYS, "row_offset", "payload")


def batch_window_spans(batch_log: DataFrame, puts: DataFrame) -> DataFrame:
    """Summarise the windows whose offsets overlap each planned batch, and flag batches that end mid-window.

    Two ranges overlap if one contains the other's first offset, so this uses two point-in-interval joins.
    """
    batches = planned_batches(batch_log)
    records = get_current_records(puts).select(
        *RECORD_KEY, "start_offset", "end_offset"
    )
    after, until, start, end = map(
        F.col, ("after", "until", "start_offset", "end_offset")
    )
    starts_in_batch = interval_join(
        records.where(end > start),
        batches,
        CONSUMER_KEY,
        start + 1,
        after + 1,
        until,
        spread_by="window_start_ms",
    )
    starts_before_batch = interval_join(
        batches.where(until > after),
        records,
        CONSUMER_KEY,
        after + 1,
        start + 2,
        end,
        spread_by="batch_no",
    )
    return (
        starts_in_batch.unionByName(starts_before_batch)
        .withColumns(
            {
                "_shared": F.least(until, end) - F.greatest(after, start),
                "_splits": end > until,
            }
        )
        .unionByName(
            batches.withColumns({"_shared": as_long(0), "_splits": F.lit(False)}),
            allowMissingColumns=True,
        )
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count("window_start_ms").alias("window_count"),
            F.min("window_start_ms").alias("first_window_ms"),
            F.max("window_start_ms").alias("last_window_ms"),
            F.sum("_shared").alias("shared_offsets"),
            F.bool_or("_splits").alias("splits_window"),
        )
    )


def _with_previous_max_offset(commits: DataFrame) -> DataFrame:
    offset = F.col("committed_offset")
    return with_preceding_aggregate(
        commits.distinct(),
        CONSUMER_KEY,
        "commit_seq",
        "_before",
        F.max,
        offset,
        is_sparse=True,
    )
