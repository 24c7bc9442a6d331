"""Message sinks: Kafka topics and file-based substitutes for the broker.

Each message has the consumer key columns, ``row_offset``, ``topic``, ``key`` and ``value``.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.files import list_names
from tablefeed.operators.ledger import OFFSET
from tablefeed.operators.offsets import get_chunk_number
from tablefeed.plans.joins import lookup_join
from tablefeed.settings import DEFAULT_ROWS_PER_CHUNK, InvalidOption, validate_minimum
from tablefeed.sources.folders import ATTEMPTS_DIR, PreCommitCheck, LoadStore, load
from tablefeed.sources.ledger_store import Ledger

# Predicate on a batch name: whether the calling consumer has recorded that batch in the ledger.
IsRecorded = Callable[[str], bool]

_RETRY_MARKER = ".retry-"
_KAFKA_RECORD_SCHEMA = "topic string, partition int, key binary, value string, headers array<struct<key string, value binary>>"


class Delivery(NamedTuple):
    """The messages a sink holds for a batch, and the receipt to store with their ledger records.

    ``committed`` is the receiver's committed offset, for receivers that commit asynchronously.
    """

    messages: DataFrame
    receipt: str | None = None
    committed: int | None = None


class Sink(ABC):
    """Base class for destinations that accept batches of messages."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, batch_name: str) -> DataFrame:
        """Append messages and return those the sink now holds for this batch."""

    @contextmanager
    def deliver(
        self, messages_df: DataFrame, batch_name: str, check_ownership: PreCommitCheck
    ) -> Iterator[Delivery]:
        """Publish a feed's batch. The feed records it in the ledger inside the ``with`` block.

        ``check_ownership`` raises if another instance of the job has taken over. It must be called before
        anything is written, and should be called again immediately before the irreversible step.
        """
        check_ownership()
        yield Delivery(self.publish(messages_df, batch_name))

    def expired(self, spark: SparkSession, is_recorded: IsRecorded) -> list[str]:
        """Return folders left by earlier runs that will never be read again."""
        return []


@dataclass(frozen=True)
class TopicFolder(Sink):
    """A file sink with one Parquet load per batch attempt. :meth:`read` uses the latest attempt of each batch.

    A retry therefore supersedes the batch's rows without deleting anything. With ``keep_first``, a retry is
    a no-op, which is safer for readers that tail the folder and may have seen the first attempt.
    Sort order is preserved: for sorted input, reading an attempt's files in name order yields offset order.
    """

    path: str
    keep_first: bool = False
    renames: bool = True

    def publish(
        self,
        messages_df: DataFrame,
        batch_name: str,
        pre_commit_check: PreCommitCheck | None = None,
        is_temporary: bool = False,
    ) -> DataFrame:
        store = self.loads(messages_df.sparkSession)
        attempt_name = batch_name
        retries = 0
        while (
            not store.publish(
                messages_df, attempt_name, pre_commit_check, is_temporary=is_temporary
            )
            and not self.keep_first
        ):
            retries += 1
            attempt_name = f"{batch_name}{_RETRY_MARKER}{retries:06d}"
        return load(
            messages_df.sparkSession, [store.find(attempt_name)], messages_df.schema
        )

    @contextmanager
    def deliver(
        self, messages_df: DataFrame, batch_name: str, check_ownership: PreCommitCheck
    ) -> Iterator[Delivery]:
        check_ownership()
        yield Delivery(self.publish(messages_df, batch_name, check_ownership))

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        batch_name: str | None = None,
    ) -> DataFrame:
        """Read one batch or all batches with the given ``schema``, excluding superseded attempts."""
        return load(
            spark,
            [
                folder
                for name, folder in self.batches(spark).items()
                if batch_name in (None, name)
            ],
            schema,
        )

    def batches(self, spark: SparkSession) -> dict[str, str]:
        """Map each batch name to the folder of its latest attempt."""
        return {
            name.partition(_RETRY_MARKER)[0]: folder
            for name, folder in self.loads(spark).listed().items()
        }

    def loads(self, spark: SparkSession) -> LoadStore:
        """Return the store of all attempts, including superseded ones."""
        return LoadStore(spark, self.path, self.renames)


@dataclass(frozen=True, kw_only=True)
class RecordedTopic(TopicFolder):
    """A topic folder for object stores, where a feed's batch becomes visible atomically with its ledger records.

    Each attempt is written once to its own folder, which is never renamed. Ledger records reference
    the committed attempt, and :meth:`read` ignores all others. A single atomic ledger write therefore
    commits both, and a retry can safely re-read the source table.
    """

    ledger: Ledger
    renames: bool = False

    @contextmanager
    def deliver(
        self, messages_df: DataFrame, batch_name: str, check_ownership: PreCommitCheck
    ) -> Iterator[Delivery]:
        check_ownership()
        attempt = f"{batch_name}@{uuid.uuid4().hex}"
        messages_df.write.parquet(self._folder(attempt))
        yield Delivery(
            load(messages_df.sparkSession, [self._folder(attempt)], messages_df.schema),
            self._prefix + attempt,
        )

    def batches(self, spark: SparkSession) -> dict[str, str]:
        receipts_df = (
            self.ledger.puts()
            .select("receipt")
            .union(self.ledger.repairs().select("receipt"))
        )
        topic_receipts = (
            receipts_df.where(F.col("receipt").startswith(self._prefix))
            .distinct()
            .collect()
        )
        attempts = sorted(
            receipt.removeprefix(self._prefix) for (receipt,) in topic_receipts
        )
        return super().batches(spark) | {
            attempt.partition("@")[0]: self._folder(attempt) for attempt in attempts
        }

    def expired(self, spark: SparkSession, is_recorded: IsRecorded) -> list[str]:
        """Return the folders of aborted attempts whose batches were committed by another attempt."""
        attempts = filter(is_recorded, list_names(spark, f"{self.path}/{ATTEMPTS_DIR}"))
        return sorted(
            set(map(self._folder, attempts)) - set(self.batches(spark).values())
        )

    @property
    def _prefix(self) -> str:
        """The prefix that distinguishes this topic's receipts from others in the same ledger."""
        return f"{self.path.rstrip('/').rpartition('/')[2]}/"

    def _folder(self, attempt: str) -> str:
        return f"{self.path}/{ATTEMPTS_DIR}/{attempt}"


@dataclass(frozen=True)
class KafkaTopics(Sink):
    """An at-least-once sink for Kafka topics that have at least ``partitions`` partitions.

    Chunks of ``rows_per_chunk`` consecutive offsets are assigned to partitions round-robin. Each partition
    has a single writer, so its messages are in offset order; a single partition gives a total order.
    ``headers`` selects from the consumer key, the offset (which lets readers deduplicate after a retry)
    and ``sender``, which identifies this job instance. Each batch is staged in the ``outbox`` folder before
    sending, so a retry maps each offset to the same row even if the table has changed. All instances of
    a job should share that folder. A feed discards the staged copy once the batch is recorded in the ledger.
    ``options`` are passed to Spark's Kafka writer and omitted from ``repr`` because they may contain credentials.
    """

    options: Mapping[str, str] = field(repr=False)
    partitions: int
    outbox: str
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
    format: str = "kafka"
    headers: tuple[str, ...] = OFFSET
    sender: str | None = None
    renames: bool = True

    def __post_init__(self) -> None:
        validate_minimum("partitions", self.partitions, 1)
        validate_minimum("rowsPerChunk", self.rows_per_chunk, 1)
        allowed_headers = (*OFFSET, "sender") if self.sender else OFFSET
        if not self.headers or not set(self.headers) <= set(allowed_headers):
            raise InvalidOption(
                f"headers must be some of {allowed_headers}, got {self.headers}"
            )

    def records(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the schema of Spark's Kafka writer, partitioned and sorted for sending."""
        partition = F.pmod(
            get_chunk_number(0, self.rows_per_chunk), self.partitions
        ).cast("int")
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in self.headers
        ]
        return (
            messages_df.withColumn("partition", partition)
            .repartitionById(self.partitions, "partition")
            .sortWithinPartitions(*OFFSET)
            .withColumn("sender", F.lit(self.sender))
            .select(
                "topic", "partition", "key", "value", F.array(*headers).alias("headers")
            )
        )

    def publish(self, messages_df: DataFrame, batch_name: str) -> DataFrame:
        staged_df = self._copies.publish(messages_df, batch_name)
        self.send(self.records(staged_df))
        return staged_df

    @contextmanager
    def deliver(
        self, messages_df: DataFrame, batch_name: str, check_ownership: PreCommitCheck
    ) -> Iterator[Delivery]:
        check_ownership()
        staged_df = self._copies.publish(messages_df, batch_name, is_temporary=True)
        check_ownership()
        self.send(self.records(staged_df))
        yield Delivery(staged_df)
        self._copies.loads(messages_df.sparkSession).discard(batch_name)

    def send(self, records_df: DataFrame) -> None:
        """Write records to the broker."""
        records_df.write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def expired(self, spark: SparkSession, is_recorded: IsRecorded) -> list[str]:
        """Return the outbox folders of batches already recorded in the ledger."""
        return [
            folder
            for batch_name, folder in self._copies.batches(spark).items()
            if is_recorded(batch_name)
        ]

    @property
    def _copies(self) -> TopicFolder:
        return TopicFolder(self.outbox, keep_first=True, renames=self.renames)


@dataclass(frozen=True)
class BrokerFolder(KafkaTopics):
    """Emulates one Kafka topic in the folder set by the ``path`` option. Like a broker, it does not deduplicate."""

    def send(self, records_df: DataFrame) -> None:
        store = self._appends(records_df.sparkSession)
        while not store.publish(records_df, f"{len(store.listed()):012d}"):
            continue

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records with their ``position`` in the partition. Assumes one file per partition per append."""
        append_folders = self._appends(spark).listed()
        append_ids = [
            (folder.rpartition("/")[2], append_id)
            for append_id, folder in append_folders.items()
        ]
        records_df = load(
            spark, list(append_folders.values()), _KAFKA_RECORD_SCHEMA
        ).select(
            "*",
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("_folder"),
            "_metadata.row_index",
        )
        join_keys = ["partition", "_folder"]
        append_order_df = spark.createDataFrame(
            append_ids, "_folder string, append string"
        )
        file_counts_df = (
            records_df.groupBy(*join_keys).count().join(append_order_df, "_folder")
        )
        start_position = F.sum("count").over(
            Window.partitionBy("partition").orderBy("append")
        ) - F.col("count")
        joined_df = lookup_join(
            records_df,
            file_counts_df.select(*join_keys, start_position.alias("position")),
            join_keys,
            "row_index",
        )
        return joined_df.withColumn(
            "position", F.col("position") + F.col("row_index")
        ).drop("_folder", "row_index")

    def _appends(self, spark: SparkSession) -> LoadStore:
        return LoadStore(spark, self.options["path"], self.renames)
