"""Lock-free ledger storage shared by any number of consumers."""

from __future__ import annotations

import math
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.files import exists, list_names, ensure_directory
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    NO_OFFSET,
    PUT_SCHEMA,
    REPAIR_SCHEMA,
    get_current_records,
    ledger_key,
)
from tablefeed.settings import Consumer
from tablefeed.sources.folders import LoadStore, load

# Only feeds populate window_id, jump_s, digest and receipt. These columns are null for all other puts.
_SCHEMA = f"{PUT_SCHEMA}, window_id bigint, jump_s bigint, digest decimal(38,0), receipt string, ledger_key string"
_SHARED = "shared"
_MERGED = "_merged"
_REPAIRS = "_repairs"
# Maximum number of uncompacted shared loads before an upsert triggers compaction.
OPEN_LOADS = 16
# A feed adds one load per batch indefinitely, so its loads are grouped into buckets of this many puts.
_PUTS_PER_BUCKET = 10_000


class LedgerConflict(RuntimeError):
    """Raised when the ledger state differs from the position a feed expects."""


class Position(NamedTuple):
    """A consumer's latest record and its highest ``put_id``."""

    window_start_ms: int
    window_end_ms: int
    end_offset: int
    window_id: int | None
    jump_s: int | None
    receipt: str | None
    last_put_id: int


def get_resume_offset_and_put_id(position: Position | None) -> tuple[int, int]:
    """Return the offset after which a consumer resumes, and its next ``put_id``."""
    return (
        (position.end_offset, position.last_put_id + 1) if position else (NO_OFFSET, 0)
    )


def get_next_batch_prefix(consumer: Consumer, position: Position | None) -> str:
    """Return the name prefix of the batch after ``position``. The consumer's recorded batches all sort before it."""
    last_offset, put_id = get_resume_offset_and_put_id(position)
    return f"{consumer.label}-{last_offset + 1:020d}-{put_id:020d}"


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table of puts, where the highest ``put_id`` per window is the current record.

    An upsert appends a load without rewriting data, so out-of-order and duplicate loads are safe. A feed's
    loads are stored in its consumer's subdirectory, named by first put ID and offset. Multi-consumer
    loads go to a shared directory and are compacted periodically. Offsets assigned to rows outside
    normal window processing are *repairs*, stored separately from the puts. Disable ``renames`` to
    write to an object store; reads are unaffected.
    """

    spark: SparkSession
    path: str
    renames: bool = True

    def upsert(self, puts_df: DataFrame) -> None:
        """Upsert puts for any consumers. Each supersedes its window's record if that has a lower ``put_id``."""
        self._add_shared(self._stored_form(puts_df))
        if len(self._shared_loads()) > OPEN_LOADS:
            self.compact()

    def compact(self) -> None:
        """Compact the shared loads into one. The originals are marked as merged and can be deleted once not in use."""
        loads = self._shared_loads()
        self._add_shared(self._load(*loads.values()).distinct())
        for name in loads:
            ensure_directory(self.spark, f"{self.path}/{_MERGED}/{name}")

    def advance(
        self,
        consumer: Consumer,
        puts_df: DataFrame,
        first_put_id: int,
        after: int = NO_OFFSET,
    ) -> Position:
        """Commit the puts of a feed batch that follows offset ``after``, and return the new position.

        Concurrent instances of a job would use the same ``first_put_id``, so the second raises :class:`LedgerConflict`.
        """
        name = f"{consumer.label}/{first_put_id // _PUTS_PER_BUCKET:016d}/{first_put_id:020d}-{after + 1:020d}"
        if not self._loads.publish(self._stored_form(puts_df), name):
            raise LedgerConflict(f"another job has moved {consumer} on in {self.path}")
        return _position(self._load(self._loads.find(name)))

    def add_repairs(self, repairs_df: DataFrame, name: str) -> None:
        """Store the offset, key, window and digest of resent rows. This is a no-op if ``name`` already exists."""
        self._loads.publish(
            _conform_to_schema(repairs_df, REPAIR_SCHEMA), f"{_REPAIRS}/{name}"
        )

    def repairs(self, consumer: Consumer | None = None) -> DataFrame:
        """Return all offsets used by repairs, optionally filtered by consumer."""
        repairs_df = load(
            self.spark, list(self._loads.listed(_REPAIRS).values()), REPAIR_SCHEMA
        )
        return repairs_df.where(_matches_consumer(consumer)) if consumer else repairs_df

    def puts(self) -> DataFrame:
        """Return all puts, including superseded ones."""
        labels = [name for name in list_names(self.spark, self.path) if name != _SHARED]
        consumer_folders = [
            folder for label in labels for folder in self._loads.shelved(label)
        ]
        return self._load(*consumer_folders, *self._shared_loads().values())

    def records(self, consumer: Consumer | None = None) -> DataFrame:
        """Return the current record for each window, optionally filtered by consumer."""
        if consumer is None:
            return get_current_records(self.puts())
        return get_current_records(
            self._puts_of(consumer, *self._loads.shelved(consumer.label))
        )

    def records_between(self, consumer: Consumer, start: int, end: int) -> DataFrame:
        """Return a consumer's records, pruning its loads to those that may contain offsets in ``(start, end]``."""
        buckets, list_loads = self._shelves(consumer), self._loads.listed
        # Legacy load names contain only the first put ID, so they cannot be pruned by offset.
        if buckets and not all("-" in name for name in list_loads(buckets[0])):
            return self.records(consumer)

        def prune_by_offset(
            names: list[str], get_first_offset: Callable[[str], float]
        ) -> list[str]:
            start_index = bisect_right(names, start + 1, key=get_first_offset)
            return names[
                max(start_index - 1, 0) : bisect_right(names, end, key=get_first_offset)
            ]

        buckets = prune_by_offset(
            buckets,
            lambda bucket: min(
                map(_parse_first_offset, list_loads(bucket)), default=math.inf
            ),
        )
        folders = {
            name: folder
            for bucket in buckets
            for name, folder in list_loads(bucket).items()
        }
        return get_current_records(
            self._puts_of(
                consumer,
                *map(folders.get, prune_by_offset(list(folders), _parse_first_offset)),
            )
        )

    def position(self, consumer: Consumer) -> Position | None:
        """Return a consumer's position, or None if it has never run. ``end_offset`` accounts for any repairs.

        Each feed batch continues from the previous position, so only the latest of the consumer's own loads is read.
        """
        latest_load = list(islice(self._newest_loads(consumer), 1))
        if not latest_load and not exists(self.spark, f"{self.path}/{_SHARED}"):
            return None
        position = _position(self._puts_of(consumer, *latest_load))
        if position is None or not exists(self.spark, f"{self.path}/{_REPAIRS}"):
            return position
        max_offset_df = self.repairs(consumer).agg(
            F.greatest(F.max("row_offset"), F.lit(position.end_offset))
        )
        return position._replace(end_offset=max_offset_df.first()[0])

    @property
    def _loads(self) -> LoadStore:
        return LoadStore(self.spark, self.path, self.renames)

    def _shelves(self, consumer: Consumer) -> list[str]:
        return [
            f"{consumer.label}/{name}"
            for name in list_names(self.spark, f"{self.path}/{consumer.label}")
        ]

    def _newest_loads(self, consumer: Consumer) -> Iterator[str]:
        for bucket in reversed(self._shelves(consumer)):
            yield from reversed(self._loads.listed(bucket).values())

    def _shared_loads(self) -> dict[str, str]:
        merged_names = set(list_names(self.spark, f"{self.path}/{_MERGED}"))
        return {
            name: folder
            for name, folder in self._loads.listed(_SHARED).items()
            if name not in merged_names
        }

    def _add_shared(self, puts_df: DataFrame) -> None:
        """Write a shared load, sorted by consumer so that filtered reads can skip other consumers' Parquet pages."""
        self._loads.publish(
            puts_df.sortWithinPartitions(*CONSUMER_KEY), f"{_SHARED}/{uuid.uuid4().hex}"
        )

    def _puts_of(self, consumer: Consumer, *consumer_folders: str) -> DataFrame:
        return self._load(*consumer_folders, *self._shared_loads().values()).where(
            _matches_consumer(consumer)
        )

    def _load(self, *folders: str) -> DataFrame:
        return load(self.spark, folders, _SCHEMA)

    def _stored_form(self, puts_df: DataFrame) -> DataFrame:
        return _conform_to_schema(
            puts_df.withColumn("ledger_key", ledger_key()), _SCHEMA
        )


def _conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns in ``schema``, filling missing ones with nulls."""
    target_schema = StructType.fromDDL(schema)
    existing_columns = rows.columns
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in existing_columns
    }
    return rows.withColumns(missing_columns).to(target_schema)


def _matches_consumer(consumer: Consumer) -> Column:
    return (F.col("table_name") == consumer.table) & (
        F.col("group_name") == consumer.group
    )


def _parse_first_offset(folder: str) -> int:
    return int(folder.rpartition("-")[2])


def _position(puts_df: DataFrame) -> Position | None:
    latest_expr = F.max_by(
        F.struct(*Position._fields[:-1]), F.struct("end_offset", "put_id")
    )
    latest_record, last_put_id = puts_df.agg(latest_expr, F.max("put_id")).first()
    return None if latest_record is None else Position(*latest_record, last_put_id)
