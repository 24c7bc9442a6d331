"""Build feeds from parsed TOML configuration. See the README for the available options."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from tablefeed.operators.ledger import OFFSET
from tablefeed.settings import (
    DEFAULT_ROWS_PER_CHUNK,
    FeedSpec,
    InvalidOption,
    Options,
    validate_option,
)
from tablefeed.sources.buffer import DEFAULT_ROWS_PER_SEGMENT, MessageBuffer
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.sinks import (
    BrokerFolder,
    KafkaTopics,
    RecordedTopic,
    Sink,
    TopicFolder,
)
from tablefeed.sources.tables import CatalogTable, FileTable, JdbcTable, Table
from tablefeed.streaming.feed import Feed
from tablefeed.streaming.shared_reads import SharedReadCache

# Hadoop URI schemes of object stores, where a directory rename is not atomic but moves one file at a time.
OBJECT_STORE_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cosn",
    "obs",
    "swift",
)


def feeds_from_config(spark: SparkSession, config: Mapping[str, Any]) -> list[Feed]:
    """Build one feed per entry in ``config["feeds"]``, using the top-level options as defaults.

    All entries are validated before any table is read. With the top-level ``shareReads`` option, consumer groups
    of the same table share their reads.
    """
    defaults = {name: value for name, value in config.items() if name != "feeds"}
    feeds = [
        feed_from_options(spark, {**defaults, **entry})
        for entry in config.get("feeds", [{}])
    ]
    for consumer, count in Counter(feed.spec.consumer for feed in feeds).items():
        if count > 1:
            raise InvalidOption(f"{consumer} is configured {count} times")
    return enable_shared_reads(feeds) if Options(defaults).flag("shareReads") else feeds


def feed_from_options(
    spark: SparkSession, raw_options: Mapping[str, Any], sink: Sink | None = None
) -> Feed:
    """Build a feed from its table, group, column, window, topic, ledger and checkpoint options.

    The sink is also built from the options unless ``sink`` is provided.
    """
    options = Options(raw_options)
    spec = FeedSpec.from_options(raw_options)
    checkpoint = (
        options.text("checkpointLocation")
        or f"{options.required('checkpoints')}/{spec.consumer.label}"
    )
    ledger = Ledger(
        spark,
        options.required("ledger"),
        _supports_atomic_rename(options, options.required("ledger")),
    )
    return Feed(
        spark,
        spec,
        _table(options, spec),
        sink or _build_sink(options, spec, ledger),
        ledger,
        checkpoint,
    )


def enable_shared_reads(feeds: Sequence[Feed]) -> list[Feed]:
    """Give feeds with the same table and time column a shared cache, so each time range is read only once."""
    sources = [(feed.table, feed.spec.time_column) for feed in feeds]
    caches: dict[int, SharedReadCache] = {}
    for feed, source in zip(feeds, sources):
        specs = [
            other_feed.spec
            for other_feed, other_source in zip(feeds, sources)
            if other_source == source
        ]
        if len(specs) > 1:
            caches.setdefault(
                sources.index(source), SharedReadCache(feed.spark, feed.table, specs)
            )
    return [
        replace(feed, shared_reads=caches.get(sources.index(source)))
        for feed, source in zip(feeds, sources)
    ]


def _supports_atomic_rename(options: Options, path: str) -> bool:
    storage = options.text(
        "storage",
        "objects" if path.partition("://")[0] in OBJECT_STORE_SCHEMES else "files",
    )
    return validate_option("storage", storage, "files|objects")[0] == "files"


def _table(options: Options, spec: FeedSpec) -> Table:
    reader_options = options.section("reader")
    if path := options.text("path"):
        file_format = options.text("format", FileTable.format)
        return FileTable(
            path,
            file_format,
            options.text("dateColumn"),
            reader_options,
            options.flag("hideDateColumn"),
        )
    table_name = ".".join(filter(None, [options.text("namespace"), spec.table]))
    if url := options.text("url"):
        connections = options.number("connections", JdbcTable.connections)
        return JdbcTable(
            url,
            table_name,
            connections,
            options.text("splitColumn"),
            reader_options,
            spec.key_columns,
        )
    return CatalogTable(table_name)


def _build_sink(options: Options, spec: FeedSpec, ledger: Ledger) -> Sink:
    if folder := options.text("bufferFolder"):
        rows_per_segment = options.number("rowsPerSegment", DEFAULT_ROWS_PER_SEGMENT)
        return MessageBuffer(
            f"{folder}/{spec.consumer.label}", ledger, spec.consumer, rows_per_segment
        )
    if folder := options.text("brokerFolder"):
        return _build_broker_sink(
            BrokerFolder, {"path": f"{folder}/{spec.topic}"}, options, ledger
        )
    if folder := options.text("topicFolder"):
        if not _supports_atomic_rename(options, folder):
            return RecordedTopic(f"{folder}/{spec.topic}", ledger=ledger)
        retry_mode = validate_option(
            "retries", options.text("retries", "replace"), "replace|keep_first"
        )[0]
        return TopicFolder(
            f"{folder}/{spec.topic}", keep_first=retry_mode == "keep_first"
        )
    if not (kafka_options := options.section("kafka")):
        raise InvalidOption(
            "give a kafka section, or one of topicFolder, brokerFolder and bufferFolder"
        )
    return _build_broker_sink(
        KafkaTopics,
        {f"kafka.{name}": value for name, value in kafka_options.items()},
        options,
        ledger,
    )


def _build_broker_sink(
    sink_class: type[KafkaTopics],
    writer_options: Mapping[str, str],
    options: Options,
    ledger: Ledger,
) -> KafkaTopics:
    # Each partition has a single writer, so no default would suit both a small table and a backfill.
    options.required("topicPartitions")
    outbox = options.text("outbox", f"{ledger.path}/_outbox")
    sender = options.text("sender")
    return sink_class(
        writer_options,
        options.number("topicPartitions"),
        outbox,
        options.number("rowsPerChunk", DEFAULT_ROWS_PER_CHUNK),
        headers=options.names("headers") or (*OFFSET, *(["sender"] if sender else [])),
        sender=sender,
        renames=_supports_atomic_rename(options, outbox),
    )
