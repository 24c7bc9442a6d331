"""Streaming jobs that maintain tables incrementally.

Each job processes the files or windows that have arrived since its last run with the same
``out_dir``, then stops and returns the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.instants import from_ms
from tablefeed.jobs.carrier import (
    CLOCK_MS,
    DAY_S,
    HOURS,
    MINUTE_S,
    MINUTES,
    WEEK_END_MS,
    CarrierDataset,
    resolve_output_dir,
    to_timed_scans,
)
from tablefeed.settings import Windows
from tablefeed.sources.stream import table_stream
from tablefeed.streaming import landing, monitors
from tablefeed.streaming.enrich import JoinSide, join_latest_matches
from tablefeed.streaming.feed import drain


def stream_topic_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate topic records for exactly-once ingestion, keeping each scan's first message and copy count."""
    records = CarrierDataset(spark, data_dir).stream("topic_records")
    table = landing.deduplicate_records(
        records, "scan_id", resolve_output_dir(spark, out_dir, "stream_topic_dedup")
    )
    return table.catch_up().withColumnRenamed("row_id", "scan_id")


def stream_mirror_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scan per topic and parcel, tolerating late and duplicate messages."""
    records = CarrierDataset(spark, data_dir).stream("topic_records")
    out_dir = resolve_output_dir(spark, out_dir, "stream_mirror_upsert")
    return landing.track_latest_states(
        records, "parcel_id", "scan_id", "scanned_at", ["status"], out_dir
    ).catch_up()


def stream_consumer_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each consumer's read and committed positions from the ledger and the commit log."""
    carrier = CarrierDataset(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "stream_consumer_progress")
    puts = carrier.stream("ledger_puts")
    commits = carrier.stream("offset_commits")
    return monitors.monitor_consumer_progress(puts, commits, out_dir).catch_up()


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages, bytes and null messages per topic in ten-minute windows."""
    records = CarrierDataset(spark, data_dir).stream("topic_records")
    out_dir = resolve_output_dir(spark, out_dir, "stream_topic_throughput")
    return monitors.monitor_topic_throughput(records, 10 * MINUTE_S, out_dir).catch_up()


def stream_delivery_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count expected and on-time scans per consumer and day, allowing a ten-minute grace period."""
    carrier = CarrierDataset(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "stream_delivery_watch")
    scans = to_timed_scans(carrier.stream("parcel_scans")).where(
        F.col("row_time") < from_ms(WEEK_END_MS)
    )
    records = carrier.stream("topic_records")
    sla_monitor = monitors.monitor_delivery_sla(
        scans, records, carrier.consumers, "scan_id", 10 * MINUTE_S, out_dir
    )
    column_renames = {
        "row_date": "scan_date",
        "owed_rows": "owed_scans",
        "on_time_rows": "on_time_scans",
    }
    return sla_monitor.catch_up().withColumnsRenamed(column_renames)


def stream_table_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clocks_ms: tuple[int, int] = (CLOCK_MS, CLOCK_MS),
) -> DataFrame:
    """Enrich each invoice with its parcel's latest scan in the prior 24 hours. Each stream has its own clock."""

    def build_join_side(
        table_name: str,
        windows: Windows,
        clock_ms: int,
        key_column: str,
        time_column: str,
        *extra_columns: str,
    ) -> JoinSide:
        options = {
            "path": CarrierDataset(spark, data_dir).path(table_name),
            "timeColumn": time_column,
            "asOf": clock_ms,
        }
        return JoinSide(
            table_stream(spark, {**options, **windows.as_options()}).select(
                key_column, time_column, *extra_columns
            ),
            key_column,
            time_column,
        )

    invoices = build_join_side(
        "freight_invoices",
        HOURS,
        clocks_ms[0],
        "invoice_id",
        "modified_at",
        "parcel_id",
    )
    scans = build_join_side(
        "parcel_scans",
        MINUTES,
        clocks_ms[1],
        "scan_id",
        "scanned_at",
        "parcel_id",
        "status",
    )
    table = join_latest_matches(
        invoices,
        scans,
        "parcel_id",
        DAY_S,
        resolve_output_dir(spark, out_dir, "stream_table_enrich"),
    )
    drain(table.start("0 seconds"))
    latest_scan_columns = [
        f"latest.{name}" for name in ("scan_id", "scanned_at", "status")
    ]
    return table.read().select(
        "probe.*", F.col("matches").alias("scans"), *latest_scan_columns
    )
