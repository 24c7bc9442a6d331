"""Jobs that apply offset commits, manage consumer buffers and replay uncommitted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.jobs.carrier import CarrierDataset, resolve_output_dir
from tablefeed.operators import commits, recovery
from tablefeed.operators.ledger import CONSUMER_KEY, OFFSET, RECORD_KEY
from tablefeed.operators.offsets import ordered_feed
from tablefeed.plans.tasks import run_concurrently
from tablefeed.sources.folders import save


def commit_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the commit log, writing final positions to ``positions`` and out-of-order commits to ``errors``."""
    out_dir = resolve_output_dir(spark, out_dir, "commit_offsets")
    applied = save(
        commits.apply_commits(CarrierDataset(spark, data_dir).commits),
        f"{out_dir}/applied",
    )
    run_concurrently(
        spark,
        lambda: save(commits.final_positions(applied), f"{out_dir}/positions"),
        lambda: save(
            applied.where(F.col("outcome") == "out_of_order"), f"{out_dir}/errors"
        ),
    )
    return applied


def trim_committed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the consumer buffers with committed rows removed."""
    carrier = CarrierDataset(spark, data_dir)
    pending = commits.trim_committed(carrier.held, carrier.commits)
    return save(
        pending, f"{resolve_output_dir(spark, out_dir, 'trim_committed_rows')}/held"
    )


def offset_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buffered rows for each planned batch, plus one open batch containing all later rows."""
    carrier = CarrierDataset(spark, data_dir)
    return commits.offset_slice(carrier.batch_log, carrier.held)


def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that each consumer has read but not committed and that are no longer buffered."""
    carrier = CarrierDataset(spark, data_dir)
    return recovery.find_missing_offsets(carrier.puts, carrier.commits, carrier.held)


def offset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the window that produced each buffered or committed offset."""
    carrier = CarrierDataset(spark, data_dir)
    requested_offsets = carrier.held.select(*OFFSET).union(
        carrier.commits.select(*CONSUMER_KEY, "committed_offset")
    )
    return recovery.offset_lookup(requested_offsets, carrier.puts)


def replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all uncommitted windows and write those whose row count has changed to ``changed_windows``."""
    carrier = CarrierDataset(spark, data_dir)
    messages, changed_windows = recovery.replay(
        carrier.puts, carrier.commits, carrier.scans
    )
    save(
        changed_windows,
        f"{resolve_output_dir(spark, out_dir, 'replay')}/changed_windows",
    )
    return messages.select(
        *RECORD_KEY, "row_offset", F.col("row_id").alias("scan_id"), "intact", "value"
    )


def merge_replayed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the buffers with gaps filled from a replay, reporting mismatches between buffered and replayed rows."""
    carrier = CarrierDataset(spark, data_dir)
    replayed = recovery.replay(carrier.puts, carrier.commits, carrier.scans).messages
    merged = recovery.merge_replayed(
        carrier.held, replayed, "scan_id"
    ).withColumnsRenamed({"held_id": "held_scan_id", "replayed_id": "replayed_scan_id"})
    return save(merged, f"{resolve_output_dir(spark, out_dir, 'merge_replayed')}/held")


def recover_open_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover each consumer's planned but uncommitted messages after a crash and write them in offset order.

    Unrecoverable offsets are written to ``unrecovered``, and the windows that explain them to ``changed_windows``.
    """
    carrier, out_dir = CarrierDataset(spark, data_dir), resolve_output_dir(
        spark, out_dir, "recover_open_batch"
    )
    batch = recovery.recover_open_batches(
        carrier.batch_log, carrier.commits, carrier.held, carrier.puts, carrier.scans
    )

    def write_messages() -> DataFrame:
        messages = save(ordered_feed(batch.messages, OFFSET), f"{out_dir}/messages")
        save(
            recovery.find_offset_gaps(batch.wanted, messages), f"{out_dir}/unrecovered"
        )
        return messages

    messages, _ = run_concurrently(
        spark,
        write_messages,
        lambda: save(batch.changed_windows, f"{out_dir}/changed_windows"),
    )
    return messages.withColumnRenamed("row_id", "scan_id")
