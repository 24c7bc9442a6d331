"""Schemas and readers for the carrier's tables, and time constants for the week that the jobs cover."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablefeed.operators.ledger import PUT_SCHEMA
from tablefeed.operators.rows import to_timed_rows
from tablefeed.plans.staging import new_staging_path
from tablefeed.session import allow_duplicate_json_keys
from tablefeed.settings import Windows, epoch_ms

MINUTE_S = 60
HOUR_S = 60 * MINUTE_S
DAY_S = 24 * HOUR_S

WEEK_START_MS = epoch_ms("2019-04-18")
WEEK_END_MS = epoch_ms("2019-04-25")
# The time at which the week's last window becomes due with the default delay.
CLOCK_MS = epoch_ms("2019-04-25 00:05")

MINUTES = Windows(WEEK_START_MS)
HOURS = Windows(WEEK_START_MS, HOUR_S, HOUR_S)

SCAN_DATE = "scan_date"

# Tables with a fixed schema. For all other tables the schema is inferred from the files.
SCHEMAS = {
    "parcel_scans": (
        "scan_id bigint, table_name string, scanned_at timestamp_ntz, inserted_at timestamp_ntz, "
        "parcel_id bigint, status string, weight_kg decimal(9,3), note string"
    ),
    "feed_consumers": (
        "table_name string, group_name string, topic string, start_ms bigint, size_s int, jump_s int, delay_s int"
    ),
    "feed_launches": (
        "launch_id bigint, launched_at timestamp_ntz, table_name string, group_name string, time_column string, "
        "index_column string, num_partitions string, window_size string, window_jump string, window_delay string, "
        "start_time string"
    ),
    "ledger_puts": PUT_SCHEMA,
    "ledger_cells": "row_key string, qualifier string, version_ms bigint, cell_value string",
    "batch_ranges": (
        "table_name string, group_name string, batch_no bigint, start_offset bigint, end_offset bigint, "
        "planned_at timestamp_ntz"
    ),
    "offset_commits": (
        "table_name string, group_name string, commit_seq bigint, committed_offset bigint, committed_at timestamp_ntz"
    ),
    "held_rows": "table_name string, group_name string, row_offset bigint, payload string",
    "topic_records": (
        "topic string, topic_partition int, topic_offset bigint, appended_at timestamp_ntz, msg_key binary, "
        "payload string"
    ),
}

# Maximum input size per micro-batch for streaming jobs.
_MAX_BYTES_PER_TRIGGER = 256 * 2**30


@dataclass(frozen=True)
class CarrierDataset:
    """Reader for a directory with one Parquet file or subdirectory per table, named ``<name>.parquet``.

    The carrier's payloads may contain duplicate JSON keys, so the session is configured to allow them.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        allow_duplicate_json_keys(self.spark)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[table_name])
            if table_name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER
        )
        # A glob pattern lets the file source accept either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")

    @property
    def scans(self) -> DataFrame:
        """Parcel scans from all depots, in the timed-row schema."""
        return to_timed_scans(self.read("parcel_scans"))

    @property
    def consumers(self) -> DataFrame:
        """The effective settings for each consumer."""
        return self.read("feed_consumers")

    @property
    def puts(self) -> DataFrame:
        """The full history of ledger writes."""
        return self.read("ledger_puts")

    @property
    def commits(self) -> DataFrame:
        """The offset commit log."""
        return self.read("offset_commits")

    @property
    def batch_log(self) -> DataFrame:
        """The log of planned batches."""
        return self.read("batch_ranges")

    @property
    def held(self) -> DataFrame:
        """Buffered rows persisted at the last shutdown."""
        return self.read("held_rows")

    @property
    def records(self) -> DataFrame:
        """Records published to the topics."""
        return self.read("topic_records")


def to_timed_scans(df: DataFrame) -> DataFrame:
    """Convert batch or streaming parcel scans to timed rows. The source may be partitioned by ``scan_date``."""
    return to_timed_rows(
        df,
        "scanned_at",
        "scan_id",
        "inserted_at",
        SCAN_DATE if SCAN_DATE in df.columns else None,
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a new staging path on the cluster's shared storage."""
    return out_dir or new_staging_path(spark, job_name)
