"""Jobs that publish source tables to topics for one consumer, several groups or all consumers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablefeed.functions.instants import as_long
from tablefeed.functions.json_rows import decode_row
from tablefeed.jobs.carrier import (
    CLOCK_MS,
    HOURS,
    WEEK_END_MS,
    WEEK_START_MS,
    CarrierDataset,
    resolve_output_dir,
)
from tablefeed.operators.messages import build_feed_messages
from tablefeed.operators.offsets import slice_feed
from tablefeed.operators.topics import parse_valid_records
from tablefeed.operators.windows import has_valid_window_settings
from tablefeed.plans.tasks import run_concurrently
from tablefeed.settings import FeedSpec, epoch_ms
from tablefeed.sources import stream
from tablefeed.sources.folders import publish_once
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.sinks import KafkaTopics, TopicFolder
from tablefeed.streaming import fleet
from tablefeed.streaming.config import feeds_from_config, enable_shared_reads
from tablefeed.streaming.feed import Feed, catch_up_all, drain
from tablefeed.streaming.landing import Replica
from tablefeed.streaming.live_table import build_foreach_batch_writer

# Source table name -> (time column, key column).
SOURCE_COLUMNS = {
    "parcel_scans": ("scanned_at", "scan_id"),
    "freight_invoices": ("modified_at", "invoice_id"),
    "gate_readings": ("read_at", "gate_id"),
    "events": ("ts", "event_id"),
    "orders": ("o_orderdate", "o_orderkey"),
}
HOURLY_OPTIONS = {"windowSize": "1 hour", "windowJump": "1 hour"}


def build_carrier_feeds(
    spark: SparkSession, data_dir: str, out_dir: str, *entries: Mapping[str, object]
) -> list[Feed]:
    """Build one feed per config entry over the carrier tables. ``startTime`` defaults to ``WEEK_START_MS``.

    Topics, checkpoints and the shared ledger are stored under ``out_dir``.
    """

    def with_source_defaults(entry: Mapping[str, object]) -> dict[str, object]:
        time_column, key_column = SOURCE_COLUMNS[entry["tableName"]]
        path = CarrierDataset(spark, data_dir).path(entry["tableName"])
        return {
            "path": path,
            "timeColumn": time_column,
            "keyColumns": key_column,
            **entry,
        }

    config = {
        "startTime": WEEK_START_MS,
        "topicFolder": f"{out_dir}/topics",
        "ledger": f"{out_dir}/ledger",
        "checkpoints": f"{out_dir}/checkpoints",
        "feeds": [with_source_defaults(entry) for entry in entries],
    }
    return feeds_from_config(spark, config)


def sent_messages(feed: Feed) -> DataFrame:
    """Read the messages a carrier feed published to its topic folder, with the source key as ``row_id``."""
    (key_column,) = feed.spec.key_columns
    schema = (
        "group_name string, row_offset bigint, window_id bigint, row_time timestamp_ntz, "
        f"row_key struct<{key_column}: bigint>, topic string, key binary, value string, sent_at timestamp_ntz"
    )
    return (
        feed.sink.read(feed.spark, schema)
        .withColumn("row_id", F.col("row_key")[key_column])
        .drop("row_key")
    )


def table_to_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream parcel scans to a topic in one-minute windows, as unkeyed JSON with contiguous offsets."""
    options = {
        "tableName": "parcel_scans",
        "topic": "scans",
        "startTime": 1555555555555,
        "delay": "1 minute",
    }
    (feed,) = build_carrier_feeds(
        spark, data_dir, resolve_output_dir(spark, out_dir, "table_to_topic"), options
    )
    feed.catch_up(CLOCK_MS)
    scan_id = F.col("row_id").alias("scan_id")
    return sent_messages(feed).select(
        "row_offset", "window_id", scan_id, "topic", "key", "value"
    )


def table_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read gate readings as an append stream with default options and write them to Parquet."""
    out_dir = resolve_output_dir(spark, out_dir, "table_stream")
    path = CarrierDataset(spark, data_dir).path("gate_readings")
    options = {
        "path": path,
        "timeColumn": "read_at",
        "startTime": WEEK_START_MS,
        "asOf": WEEK_END_MS,
    }
    readings = stream.table_stream(spark, options)
    drain(
        readings.writeStream.option(
            "checkpointLocation", f"{out_dir}/checkpoint"
        ).start(f"{out_dir}/readings")
    )
    return spark.read.schema(readings.schema).parquet(f"{out_dir}/readings")


def stream_backfill_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill gate readings in daily micro-batches, restarting mid-week, and tag each row with its batch number."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_backfill_batches")
    path = CarrierDataset(spark, data_dir).path("gate_readings")
    sink = TopicFolder(f"{out_dir}/readings", keep_first=True)
    options = {
        "path": path,
        "timeColumn": "read_at",
        "startTime": WEEK_START_MS,
        "windowsPerBatch": 24 * 60,
    }

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        sink.publish(
            batch_df.select(as_long(batch_no).alias("batch_no"), "*"),
            f"{batch_no:012d}",
        )

    def build_writer(readings: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(readings, out_dir, write_batch)

    for clock_ms in (epoch_ms("2019-04-21 00:05"), CLOCK_MS):
        drain(
            stream.start_rate_limited_query(
                spark, {**options, "asOf": clock_ms}, build_writer, poll="0 seconds"
            )
        )
    return spark.read.parquet(*sink.batches(spark).values())


def backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill January's events in hourly windows without pausing. A live run can resume where it ends."""
    options = {
        "tableName": "events",
        "startTime": epoch_ms("2024-01-01"),
        **HOURLY_OPTIONS,
    }
    (feed,) = build_carrier_feeds(
        spark, data_dir, resolve_output_dir(spark, out_dir, "backfill"), options
    )
    feed.catch_up(epoch_ms("2024-01-31 00:05"))
    return sent_messages(feed).select(
        "row_offset",
        "window_id",
        F.col("row_id").alias("event_id"),
        F.col("row_time").alias("ts"),
        "value",
    )


def consumer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run three consumer groups concurrently on parcel scans, each with its own windows, topic and checkpoint.

    The groups share a ledger. The group with overlapping windows is stopped and restarted partway through.
    """
    groups = {
        "live": {},
        "overlap": {"windowSize": "2 hours", "windowJump": "1 hour"},
        "spot": {
            "windowSize": "15 minutes",
            "windowJump": "1 hour",
            "startTime": epoch_ms("2019-04-19 00:50"),
        },
    }
    entries = (
        {"tableName": "parcel_scans", "groupName": name, "topic": name, **groups[name]}
        for name in groups
    )
    live, overlap, spot = build_carrier_feeds(
        spark, data_dir, resolve_output_dir(spark, out_dir, "consumer_groups"), *entries
    )
    runs = [
        (live, [CLOCK_MS]),
        (overlap, [epoch_ms("2019-04-21"), CLOCK_MS]),
        (spot, [epoch_ms("2019-04-24")]),
    ]
    messages = _run_feeds_concurrently(spark, runs)
    return messages.select(
        "group_name", "row_offset", "window_id", F.col("row_id").alias("scan_id")
    )


def shared_group_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve three consumer groups with different windows and delays from a single read of the invoices."""
    groups = {
        "billing": HOURLY_OPTIONS,
        "audit": {
            "windowSize": "24 hours",
            "windowJump": "12 hours",
            "delay": "6 hours",
        },
        "sample": {
            "windowSize": "10 minutes",
            "windowJump": "1 hour",
            "startTime": epoch_ms("2019-04-20 00:30"),
        },
    }
    entries = (
        {
            "tableName": "freight_invoices",
            "groupName": name,
            "topic": name,
            **groups[name],
        }
        for name in groups
    )
    feeds = enable_shared_reads(
        build_carrier_feeds(
            spark,
            data_dir,
            resolve_output_dir(spark, out_dir, "shared_group_reads"),
            *entries,
        )
    )
    catch_up_all(feeds, CLOCK_MS)
    messages = reduce(DataFrame.unionByName, map(sent_messages, feeds))
    return messages.select(
        "group_name", "row_offset", "window_id", F.col("row_id").alias("invoice_id")
    )


def change_feed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill gate readings in large windows, then switch the consumer to smaller windows twice."""
    out_dir = resolve_output_dir(spark, out_dir, "change_feed_windows")
    runs = [
        ("6 hours", "6 hours", epoch_ms("2019-04-21 03:00")),
        ("10 minutes", "5 minutes", epoch_ms("2019-04-23 12:00")),
        ("1 minute", "1 minute", CLOCK_MS),
    ]
    cutover_times_ms = []
    for run_index, (size, jump, clock_ms) in enumerate(runs):
        options = {
            "tableName": "gate_readings",
            "startTime": 1555545600555,
            "windowSize": size,
            "windowJump": jump,
        }
        (feed,) = build_carrier_feeds(spark, data_dir, out_dir, options)
        if run_index:
            cutover_times_ms.append(feed.change_windows().start_ms)
        feed.catch_up(clock_ms)

    messages = feed.sink.read(
        spark,
        "row_offset bigint, window_start_ms bigint, window_end_ms bigint, value string",
    )
    run_no = sum(
        (
            (F.col("window_start_ms") >= start_ms).cast("int")
            for start_ms in cutover_times_ms
        ),
        F.lit(1),
    )
    reading = decode_row(
        F.col("value"), CarrierDataset(spark, data_dir).read("gate_readings").schema
    )
    return messages.withColumn("reading", reading).select(
        "row_offset",
        run_no.alias("run_no"),
        "window_start_ms",
        "window_end_ms",
        "reading.*",
    )


def multi_table_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish invoices, gate readings and orders from one job, each to a topic named after its table."""
    daily_options = {"windowSize": "24 hours", "windowJump": "24 hours"}
    invoices, readings, orders = build_carrier_feeds(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "multi_table_feed"),
        {"tableName": "freight_invoices", **HOURLY_OPTIONS},
        {"tableName": "gate_readings"},
        {"tableName": "orders", "startTime": epoch_ms("1995-01-01"), **daily_options},
    )
    runs = [
        (invoices, [CLOCK_MS]),
        (readings, [CLOCK_MS]),
        (orders, [epoch_ms("2001-08-03 00:05")]),
    ]
    return _run_feeds_concurrently(spark, runs).select(
        "topic", "row_offset", "window_id", "row_id", "row_time", "value"
    )


def resume_without_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restart a feed with overlapping windows mid-week on a new checkpoint, resuming from the ledger.

    The second run is configured with a different start time, which it ignores.
    """
    out_dir = resolve_output_dir(spark, out_dir, "resume_without_checkpoint")
    options = {
        "tableName": "freight_invoices",
        "windowSize": "90 minutes",
        "windowJump": "1 hour",
    }
    restart_ms = epoch_ms("2019-04-21 12:00")
    restart_options = {
        **options,
        "startTime": restart_ms,
        "checkpoints": f"{out_dir}/new_checkpoints",
    }
    for entry, clock_ms in ((options, restart_ms), (restart_options, CLOCK_MS)):
        (feed,) = build_carrier_feeds(spark, data_dir, out_dir, entry)
        feed.catch_up(clock_ms)
    return sent_messages(feed).select(
        "row_offset", "window_id", F.col("row_id").alias("invoice_id"), "sent_at"
    )


def kafka_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish parcel scans hourly as Kafka records across 12 partitions, writing to a folder instead of a broker."""
    out_dir = resolve_output_dir(spark, out_dir, "kafka_records")
    (feed,) = build_carrier_feeds(
        spark,
        data_dir,
        out_dir,
        {"tableName": "parcel_scans", "topic": "scans", **HOURLY_OPTIONS},
    )
    kafka_sink = KafkaTopics(
        {"path": f"{out_dir}/broker"},
        partitions=12,
        outbox=f"{out_dir}/outbox",
        format="parquet",
    )
    replace(feed, sink=kafka_sink).catch_up(CLOCK_MS)
    row_offset = (
        F.map_from_entries("headers")["row_offset"]
        .cast("string")
        .cast("long")
        .alias("row_offset")
    )
    return spark.read.parquet(f"{out_dir}/broker").select(
        "topic", "partition", row_offset, "key", "value"
    )


def resume_from_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume every configured consumer from its ledger position, without a checkpoint.

    New records are written to a ledger under ``out_dir``, and consumers with invalid window settings to ``skipped``.
    """
    carrier, out_dir = CarrierDataset(spark, data_dir), resolve_output_dir(
        spark, out_dir, "resume_from_ledger"
    )
    sink = TopicFolder(f"{out_dir}/topics", keep_first=True)
    ledger = Ledger(spark, f"{out_dir}/ledger")
    messages, _ = run_concurrently(
        spark,
        lambda: fleet.resume_all(
            carrier.consumers,
            _read_all_puts(carrier, ledger),
            carrier.scans,
            sink,
            ledger,
            CLOCK_MS,
        ),
        lambda: publish_once(
            carrier.consumers.where(~has_valid_window_settings()), f"{out_dir}/skipped"
        ),
    )
    scan_id = F.col("row_id").alias("scan_id")
    return messages.select(
        "table_name", "group_name", "row_offset", "window_start_ms", scan_id, "topic"
    )


def resend_missed_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resend scans from committed windows that are missing from the topic, and record their new offsets."""
    carrier = CarrierDataset(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "resend_missed_rows")
    sink = TopicFolder(f"{out_dir}/topics", keep_first=True)
    ledger = Ledger(spark, f"{out_dir}/ledger")
    delivered = parse_valid_records(carrier.records, "scan_id")
    messages = fleet.resend_missed(
        carrier.consumers,
        _read_all_puts(carrier, ledger),
        carrier.commits,
        carrier.scans,
        delivered,
        sink,
        ledger,
        CLOCK_MS,
    )
    return messages.select(
        "table_name",
        "group_name",
        "row_offset",
        F.col("row_id").alias("scan_id"),
        "topic",
        "value",
    )


def replicate_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the week's invoices from their JSON feed into a typed table, in two batches."""
    out_dir = resolve_output_dir(spark, out_dir, "replicate_table")
    invoices = CarrierDataset(spark, data_dir).read("freight_invoices")
    spec = FeedSpec("freight_invoices", "modified_at", HOURS, ("invoice_id",))
    messages = build_feed_messages(invoices, spec, HOURS.due(CLOCK_MS), CLOCK_MS)
    published = TopicFolder(f"{out_dir}/topic", keep_first=True).publish(
        messages, "week"
    )

    replica = Replica(invoices, spec.key_columns, f"{out_dir}/replica")
    split_offset = published.count() // 2
    replica.apply(slice_feed(published, end=split_offset), 0)
    replica.apply(slice_feed(published, start=split_offset), 1)
    return replica.read()


def _run_feeds_concurrently(
    spark: SparkSession, runs: list[tuple[Feed, list[int]]]
) -> DataFrame:
    """Run the feeds concurrently, each up to its clock times in order, and return the union of their messages."""

    def run_feed(feed: Feed, clocks_ms: list[int]) -> DataFrame:
        for clock_ms in clocks_ms:
            feed.catch_up(clock_ms)
        return sent_messages(feed)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(run_feed, *run_args) for run_args in runs)),
    )


def _read_all_puts(carrier: CarrierDataset, ledger: Ledger) -> DataFrame:
    """Union the carrier's ledger puts with those written by earlier runs of the job."""
    return carrier.puts.unionByName(ledger.puts().select(*carrier.puts.columns))
