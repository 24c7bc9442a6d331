"""Jobs that run individual feed stages: table scans, windowing, JSON encoding, offsets, ordering and chunking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import format_window_bound, floor_div, from_ms
from tablefeed.jobs.carrier import (
    CLOCK_MS,
    DAY_S,
    HOUR_S,
    HOURS,
    MINUTE_S,
    MINUTES,
    WEEK_START_MS,
    CarrierDataset,
    resolve_output_dir,
)
from tablefeed.operators import offsets, rows, windows
from tablefeed.operators.ledger import CONSUMER_KEY
from tablefeed.settings import DEFAULT_ROWS_PER_CHUNK, Windows, epoch_ms
from tablefeed.sources.folders import save, read_with_file_positions
from tablefeed.sources.tables import FileTable, Table


def sql_window_scan(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Read the gate readings in a fixed time range from ``table``, which defaults to the carrier's files."""
    table = table or FileTable(CarrierDataset(spark, data_dir).path("gate_readings"))
    return table.scan(spark, "read_at", 1555660800555, 1556038800999)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter parcel scans to the weekend. Bounds are truncated to whole seconds; scan timestamps are not."""
    low_ms = epoch_ms("2019-04-20 00:00:00.750")
    high_ms = epoch_ms("2019-04-22 00:00:00.750")
    return rows.filter_time_range(
        CarrierDataset(spark, data_dir).read("parcel_scans"),
        "scanned_at",
        low_ms,
        high_ms,
    )


def window_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the due windows for each consumer, with their bounds formatted for a database query."""
    return windows.build_window_schedule(
        CarrierDataset(spark, data_dir).consumers, CLOCK_MS
    ).select(
        *CONSUMER_KEY,
        "window_id",
        "window_start_ms",
        "window_end_ms",
        format_window_bound(F.col("window_start_ms")).alias("lower_bound"),
        format_window_bound(F.col("window_end_ms")).alias("upper_bound"),
    )


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orders to daily tumbling windows, flagging boundary duplicates that half-open bounds would exclude."""
    daily_windows = Windows(epoch_ms("1995-01-01"), DAY_S, DAY_S)
    orders = CarrierDataset(spark, data_dir).read("orders")
    in_half_open = F.col("o_orderdate") < from_ms(
        WindowGrid.of(daily_windows).end_of(F.col("window_id"))
    )
    return windows.assign_windows(
        orders,
        "o_orderdate",
        daily_windows,
        daily_windows.due(epoch_ms("2001-08-03 00:05")),
    ).select(
        "window_id", "o_orderkey", "o_orderdate", in_half_open.alias("in_half_open")
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parcel scans to 150-second windows that slide every minute, with one row per scan and window."""
    sliding = Windows(1555545607250, size_s=150, jump_s=MINUTE_S)
    scans = CarrierDataset(spark, data_dir).read("parcel_scans")
    windowed = windows.assign_windows(
        scans, "scanned_at", sliding, sliding.due(CLOCK_MS)
    )
    return windows.with_window_bounds(windowed, WindowGrid.of(sliding)).select(
        "window_id", "scan_id", "window_start_ms", "scanned_at"
    )


def gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate readings in 15-minute windows that start at a quarter past each hour."""
    gapped = Windows(epoch_ms("2019-04-18 00:15"), size_s=15 * MINUTE_S, jump_s=HOUR_S)
    readings = CarrierDataset(spark, data_dir).read("gate_readings")
    windowed = windows.assign_windows(readings, "read_at", gapped, gapped.due(CLOCK_MS))
    return windowed.select("window_id", *readings.columns)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each invoice as a JSON object, regardless of the table's schema."""
    return rows.rows_to_json(
        CarrierDataset(spark, data_dir).read("freight_invoices"), "invoice_id"
    )


def assign_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign offsets to gate readings, which have no unique key, in daily windows, continuing from an earlier run."""
    daily_windows = Windows(WEEK_START_MS, DAY_S, DAY_S)
    readings = CarrierDataset(spark, data_dir).read("gate_readings")
    windowed = windows.assign_windows(
        readings, "read_at", daily_windows, daily_windows.due(CLOCK_MS)
    )
    with_offsets = offsets.assign_offsets(windowed, "read_at", after=4294967290)
    return with_offsets.select("row_offset", "window_id", *readings.columns)


def ordered_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, writers: int = 8
) -> DataFrame:
    """Write the hourly parcel scan feed as sorted files, then read back each record's file number and position."""
    scans = CarrierDataset(spark, data_dir).read("parcel_scans")
    sort_columns = ["window_id", "scanned_at", "scan_id"]
    windowed = windows.assign_windows(scans, "scanned_at", HOURS, HOURS.due(CLOCK_MS))
    records = rows.rows_to_json(
        offsets.ordered_feed(windowed, sort_columns, writers),
        *sort_columns,
        columns=scans.columns,
    )
    path = f"{resolve_output_dir(spark, out_dir, 'ordered_feed')}/feed"
    save(records, path)
    return read_with_file_positions(spark, path, records.drop("value").schema).select(
        "position", "window_id", "scan_id", "scanned_at", "file_no"
    )


def window_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and offset range of every one-minute window of parcel scans, including empty windows."""
    minute_windows = Windows(1555545600555)
    scans = CarrierDataset(spark, data_dir).read("parcel_scans")
    return offsets.build_window_ledger(
        scans, "scanned_at", minute_windows, minute_windows.due(CLOCK_MS)
    ).select(
        "window_id",
        "window_start_ms",
        "window_end_ms",
        "row_count",
        "start_offset",
        "end_offset",
    )


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each daily batch of the parcel scan feed into chunks of 100 rows and summarize each chunk."""
    scans = (
        CarrierDataset(spark, data_dir)
        .read("parcel_scans")
        .select("scanned_at", "scan_id")
    )
    windowed = windows.assign_windows(
        scans, "scanned_at", MINUTES, MINUTES.due(CLOCK_MS)
    )
    feed = offsets.assign_offsets(windowed, "scanned_at", ["scan_id"])
    batches = feed.withColumn(
        "batch_no", floor_div(F.col("window_id"), DAY_S // MINUTE_S)
    )
    return (
        offsets.with_chunk_number(batches, DEFAULT_ROWS_PER_CHUNK)
        .groupBy("batch_no", "chunk_no")
        .agg(
            F.min("row_offset").alias("first_offset"),
            F.max("row_offset").alias("last_offset"),
            F.min_by("scan_id", "row_offset").alias("first_scan_id"),
            F.max_by("scan_id", "row_offset").alias("last_scan_id"),
            F.count("*").alias("row_count"),
        )
    )
