"""Streaming queries that monitor feed progress, throughput and delivery SLAs.

None of them sets a watermark, because dropping late rows would hide the problems they are meant to detect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.instants import (
    MICROS_PER_SECOND,
    as_long,
    floor_div,
    from_micros,
    to_micros,
)
from tablefeed.operators.ledger import CONSUMER_KEY, RECORD_KEY, coalesce_offset
from tablefeed.operators.topics import parse_valid_records
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.spans import any_of, compute_covering_spans
from tablefeed.sources.upsert_table import UpsertTable
from tablefeed.streaming.live_table import (
    LiveTable,
    upsert_batch,
    build_foreach_batch_writer,
    materialize_aggregate,
)

_CONSUMER_DAY_KEY = (*CONSUMER_KEY, "row_date")
_EVENT_SCHEMA = "table_name string, group_name string, topic string, row_id bigint, at_us bigint, wait_us bigint, batch_id bigint"
_COUNTS_SCHEMA = "table_name string, group_name string, row_date date, owed_rows bigint, on_time_rows bigint"


def monitor_consumer_progress(
    puts: DataFrame, commits: DataFrame, path: str
) -> LiveTable:
    """Track each consumer's window count, offsets and last activity from streams of puts and commits."""
    windows = puts.select(*RECORD_KEY).dropDuplicates()
    read_events = puts.select(
        *CONSUMER_KEY, "end_offset", F.col("written_at").alias("_at")
    )
    commit_events = commits.select(
        *CONSUMER_KEY, "committed_offset", F.col("committed_at").alias("_at")
    )
    read_offset = coalesce_offset("_read")
    committed_offset = coalesce_offset("_committed")
    progress = (
        windows.unionByName(read_events, allowMissingColumns=True)
        .unionByName(commit_events, allowMissingColumns=True)
        .groupBy(*CONSUMER_KEY)
        .agg(
            F.count("window_start_ms").alias("windows_read"),
            F.max("end_offset").alias("_read"),
            F.max("committed_offset").alias("_committed"),
            F.max("_at").alias("last_activity"),
        )
        .select(
            *CONSUMER_KEY,
            "windows_read",
            read_offset.alias("read_offset"),
            committed_offset.alias("committed_offset"),
            F.greatest(read_offset - committed_offset, F.lit(0)).alias("uncommitted"),
            "last_activity",
        )
    )
    return materialize_aggregate(progress, CONSUMER_KEY, path)


def monitor_topic_throughput(records: DataFrame, period_s: int, path: str) -> LiveTable:
    """Track message count, null message count and payload bytes per topic and period."""
    period = F.window("appended_at", f"{period_s} seconds")
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    throughput = records.groupBy("topic", period["start"].alias("period_start")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("payload").isNull()).alias("null_messages"),
        F.sum(payload_bytes).alias("payload_bytes"),
        F.max(payload_bytes).alias("max_payload_bytes"),
    )
    return materialize_aggregate(throughput, ["topic", "period_start"], path)


def monitor_delivery_sla(
    rows: DataFrame,
    records: DataFrame,
    consumers: DataFrame,
    key_field: str,
    grace_s: int,
    path: str,
) -> LiveTable:
    """Count, per consumer and day, the expected rows and those that reached the consumer's topic on time.

    ``rows`` is a stream of timestamped rows. A row is on time if it is appended between its event time
    and ``grace_s`` after the latest possible release of its window. Consumers with gaps between their
    windows are not expected to receive every row, so they are excluded.

    Either stream can be arbitrarily far ahead of the other. A state store could not retain that much
    history, so both are written to a table, and each batch is joined only with the nearby days that can match.
    """
    spark = rows.sparkSession
    wait_s = as_long(F.col("size_s")) + F.col("delay_s") + grace_s
    monitored_consumers = consumers.where(
        F.col("jump_s").between(1, F.col("size_s"))
    ).select(
        *CONSUMER_KEY,
        "topic",
        "start_ms",
        (wait_s * MICROS_PER_SECOND).alias("wait_us"),
    )
    max_wait_s = (
        max(monitored_consumers.agg(F.max("wait_us")).first()[0] or 0, 0)
        // MICROS_PER_SECOND
    )
    row_time_us = to_micros(F.col("row_time"))
    events = rows.select(
        "table_name", "row_id", row_time_us.alias("at_us")
    ).unionByName(
        parse_valid_records(records, key_field).select(
            "topic", "row_id", to_micros(F.col("appended_at")).alias("at_us")
        ),
        allowMissingColumns=True,
    )
    # Store events sorted by time so that time-range reads can skip unrelated row groups.
    schema = StructType.fromDDL(_EVENT_SCHEMA)
    events_table = UpsertTable(
        spark,
        f"{path}/_events",
        schema,
        lambda df: df.to(schema).sortWithinPartitions("at_us"),
    )
    counts_table = UpsertTable(
        spark, path, StructType.fromDDL(_COUNTS_SCHEMA), _sum_daily_counts
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_batch(
                events_table,
                _build_expected_and_arrived_rows(batch, monitored_consumers, batch_id),
                batch_id,
            )
        finally:
            batch.unpersist()
        stored_events = events_table.unmerged()
        if batch_id > 0:
            new_events = stored_events.where(F.col("batch_id") == batch_id)
            event_time_s = floor_div(F.col("at_us"), MICROS_PER_SECOND)
            spans = compute_covering_spans(
                new_events, event_time_s - max_wait_s, event_time_s + max_wait_s + 1
            )
            time_filter = any_of(
                F.col("at_us").between(*(bound * MICROS_PER_SECOND for bound in span))
                for span in spans
            )
            stored_events = stored_events.where(time_filter).join(
                new_events.select("row_id").distinct(), "row_id", "left_semi"
            )
        upsert_batch(
            counts_table, _find_new_outcomes(stored_events, batch_id), batch_id
        )

    return LiveTable(
        build_foreach_batch_writer(events, path, process_batch), counts_table.read
    )


def _build_expected_and_arrived_rows(
    events: DataFrame, monitored_consumers: DataFrame, batch_id: int
) -> DataFrame:
    """Return one row per source row and consumer expecting it, plus one row per arrival with a null consumer."""
    is_source_row = F.col("table_name").isNotNull()
    expected = (
        lookup_join(
            events.where(is_source_row).drop("topic"),
            monitored_consumers,
            ["table_name"],
            "row_id",
        )
        .where(
            floor_div(F.col("at_us"), MICROS_PER_SECOND)
            >= floor_div(F.col("start_ms"), 1000)
        )
        .drop("start_ms")
    )
    arrivals = (
        events.where(~is_source_row).select("topic", "row_id", "at_us").distinct()
    )
    return expected.unionByName(arrivals, allowMissingColumns=True).withColumn(
        "batch_id", as_long(batch_id)
    )


def _find_new_outcomes(events: DataFrame, batch_id: int) -> DataFrame:
    """Return count increments for the rows first identified as expected, or as on time, in this batch."""
    is_expected = F.col("table_name").isNotNull()
    is_new = F.col("batch_id") == batch_id
    expected = events.where(is_expected).withColumn(
        "row_date", F.to_date(from_micros(F.col("at_us")))
    )
    arrivals = events.where(~is_expected).select(
        "topic",
        "row_id",
        F.col("at_us").alias("arrived_us"),
        F.col("batch_id").alias("arrived_in"),
    )
    on_time = (
        expected.join(arrivals, ["topic", "row_id"])
        .where((F.col("arrived_us") - F.col("at_us")).between(0, F.col("wait_us")))
        .groupBy(*_CONSUMER_DAY_KEY, "row_id")
        .agg(F.min(F.greatest("batch_id", "arrived_in")).alias("batch_id"))
    )
    return (
        expected.where(is_new)
        .select(*_CONSUMER_DAY_KEY, *_build_count_columns(1, 0))
        .union(
            on_time.where(is_new).select(
                *_CONSUMER_DAY_KEY, *_build_count_columns(0, 1)
            )
        )
    )


def _build_count_columns(
    expected_count: int, on_time_count: int
) -> tuple[Column, Column]:
    return as_long(expected_count).alias("owed_rows"), as_long(on_time_count).alias(
        "on_time_rows"
    )


def _sum_daily_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_CONSUMER_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("owed_rows", "on_time_rows"))
    )
