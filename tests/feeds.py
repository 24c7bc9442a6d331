"""Test helpers to build, reconfigure, inspect and inject failures into a feed over the ticks table."""

import json
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tablefeed.sources.ledger_store import Ledger
from tablefeed.streaming.config import feed_from_options
from tablefeed.streaming.feed import Feed
from tests.support import START_MS, TICK_SCHEMA, TICKS, create_df, collect_sorted

MESSAGE_SCHEMA = (
    "group_name string, row_offset bigint, window_id bigint, key binary, value string"
)
EXPECTED_LEDGER = [(0, -1, 3), (1, 3, 5), (2, 5, 5), (3, 5, 6), (4, 6, 7)]


def make_tick_options(
    spark: SparkSession, base_dir: Path, **options: object
) -> dict[str, object]:
    """Return the options for a feed under ``base_dir``, writing the ticks table there if it does not exist."""
    if not (base_dir / "ticks").exists():
        create_df(spark, TICK_SCHEMA, TICKS).coalesce(2).write.parquet(
            f"{base_dir}/ticks"
        )
    subdirs = {
        "path": "ticks",
        "topicFolder": "topics",
        "ledger": "ledger",
        "checkpointLocation": "checkpoint",
    }
    defaults = {
        "tableName": "ticks",
        "groupName": "g1",
        "timeColumn": "ts",
        "keyColumns": "id",
        "startTime": START_MS,
    }
    return {
        **defaults,
        **{option: f"{base_dir}/{subdir}" for option, subdir in subdirs.items()},
        **options,
    }


def make_tick_feed(spark: SparkSession, base_dir: Path, **options: object) -> Feed:
    return feed_from_options(spark, make_tick_options(spark, base_dir, **options))


def insert_ticks(feed: Feed, *rows: tuple) -> None:
    create_df(feed.spark, TICK_SCHEMA, rows).write.mode("append").parquet(
        feed.table.path
    )


def with_spec(feed: Feed, **overrides) -> Feed:
    return replace(feed, spec=replace(feed.spec, **overrides))


def with_windows(feed: Feed, **overrides) -> Feed:
    return with_spec(feed, windows=replace(feed.spec.windows, **overrides))


def with_new_checkpoint(feed: Feed) -> Feed:
    return replace(feed, checkpoint=f"{feed.checkpoint}-new")


def summarize_messages(messages) -> list[tuple]:
    rows = collect_sorted(messages, "row_offset", "window_id", "value")
    return [
        (offset, window_id, json.loads(value)["id"])
        for offset, window_id, value in rows
    ]


def sent(feed: Feed) -> list[tuple]:
    messages = feed.sink.read(feed.spark, MESSAGE_SCHEMA)
    return summarize_messages(messages.where(messages.group_name == feed.spec.group))


def get_recorded_windows(feed: Feed) -> list[tuple]:
    puts = feed.ledger.puts()
    return collect_sorted(
        puts.where(puts.group_name == feed.spec.group),
        "window_id",
        "start_offset",
        "end_offset",
    )


@dataclass(frozen=True)
class FailingLedger(Ledger):
    def advance(self, *args):
        raise OSError("the ledger is out")


def crash(position) -> None:
    raise OSError("the job is killed")


def fail_before_ledger_write(feed: Feed, clock_ms: int) -> None:
    with pytest.raises(StreamingQueryException, match="the ledger is out"):
        replace(
            feed,
            ledger=FailingLedger(feed.spark, feed.ledger.path, feed.ledger.renames),
        ).catch_up(clock_ms)
