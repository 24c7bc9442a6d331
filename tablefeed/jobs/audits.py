"""Audit jobs across all feeds: option validation, consumer lag and row completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.jobs.carrier import CLOCK_MS, MINUTES, CarrierDataset, resolve_output_dir
from tablefeed.operators import commits, coverage, launches, windows
from tablefeed.settings import epoch_ms
from tablefeed.sources.folders import save


def validate_feed_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each launch's options and apply defaults. Write invalid launches to ``quarantine`` with the reason."""
    launches_df = CarrierDataset(spark, data_dir).read("feed_launches")
    out_dir = resolve_output_dir(spark, out_dir, "validate_feed_options")
    validated_df = save(launches.validate_launches(launches_df), f"{out_dir}/checked")
    save(
        validated_df.where(F.col("bad_option").isNotNull()).drop("in_force"),
        f"{out_dir}/quarantine",
    )
    return validated_df.select("launch_id", "bad_option", "in_force.*")


def restart_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each launch matches its consumer's saved settings and whether its start time is ignored."""
    carrier = CarrierDataset(spark, data_dir)
    return launches.check_restarts(
        carrier.read("feed_launches"), carrier.consumers, carrier.puts
    )


def delay_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's released windows and the scans pending due to its delay, as of 2019-04-23 12:00 UTC."""
    carrier = CarrierDataset(spark, data_dir)
    return coverage.delay_gate(
        carrier.consumers, carrier.scans, epoch_ms("2019-04-23 12:00")
    ).withColumnsRenamed(
        {"released_rows": "released_scans", "waiting_rows": "waiting_scans"}
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving scans that a feed with default options misses because their window was already read."""
    late_df = windows.late_rows(
        CarrierDataset(spark, data_dir).scans, MINUTES, MINUTES.due(CLOCK_MS)
    )
    return late_df.withColumnRenamed("row_id", "scan_id")


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer's scans that are published once, duplicated, pending, or never published (by reason)."""
    carrier = CarrierDataset(spark, data_dir)
    return coverage.feed_coverage(carrier.consumers, carrier.scans, CLOCK_MS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag in uncommitted offsets, time and unread scans."""
    carrier = CarrierDataset(spark, data_dir)
    lag_df = coverage.consumer_lag(
        carrier.consumers, carrier.puts, carrier.commits, carrier.scans, CLOCK_MS
    )
    return lag_df.withColumnRenamed("unread_rows", "unread_scans")


def ledger_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded windows whose scan count has changed, so a replay would assign different offsets."""
    carrier = CarrierDataset(spark, data_dir)
    return coverage.recount_windows(carrier.puts, carrier.scans)


def batch_window_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that each planned batch spans and whether the batch ends mid-window."""
    carrier = CarrierDataset(spark, data_dir)
    return commits.batch_window_spans(carrier.batch_log, carrier.puts)


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit that completed each non-empty window, along with its latency."""
    carrier = CarrierDataset(spark, data_dir)
    return commits.commit_latency(carrier.puts, carrier.commits)
