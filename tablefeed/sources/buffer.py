"""A sink that retains each message only until the receiver commits it.

The feed only appends batches and the receiver only appends commits, so no locking is needed. A batch is
stored in segments, each named after its last offset. A commit deletes the segments at or below its offset
and rewrites the segment containing it, so it rewrites at most one segment regardless of batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.files import create, discard, list_names, mark_temporary
from tablefeed.operators.ledger import NO_OFFSET
from tablefeed.operators.offsets import get_chunk_number, slice_feed
from tablefeed.settings import Consumer, InvalidOption, validate_minimum
from tablefeed.sources.folders import PreCommitCheck, LoadStore, load
from tablefeed.sources.ledger_store import Ledger, get_resume_offset_and_put_id
from tablefeed.sources.sinks import Delivery, IsRecorded, Sink

DEFAULT_ROWS_PER_SEGMENT = 1_000_000
_SEGMENT_COLUMN = "last_offset"


class CommitRefused(ValueError):
    """A commit offset is below the committed offset or above the latest offset the feed has sent."""


@dataclass(frozen=True)
class MessageBuffer(Sink):
    """A buffer of one consumer's uncommitted messages. All state is stored under ``path``, so it survives restarts.

    A run only deletes the segments it wrote. Committed segments from earlier runs or other
    processes are no longer read, and :meth:`expired` lists them for cleanup.
    """

    path: str
    ledger: Ledger
    consumer: Consumer
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT

    def __post_init__(self) -> None:
        validate_minimum("rowsPerSegment", self.rows_per_segment, 1)

    def committed(self) -> int:
        """Return the highest offset the receiver has committed."""
        return max(
            (int(name) - 1 for name in list_names(self.ledger.spark, self._commits)),
            default=NO_OFFSET,
        )

    def newest(self) -> int:
        """Return the highest offset in the ledger. Unrecorded batches stay hidden because a retry needs them intact."""
        return get_resume_offset_and_put_id(self.ledger.position(self.consumer))[0]

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the uncommitted messages. Consume them before the next commit, which may delete their files."""
        committed_offset = self.committed()
        latest_offset = self.newest()
        segment_dirs = [
            segment_dir
            for last_offset, segment_dir in self._segments().items()
            if last_offset > committed_offset
        ]
        return slice_feed(
            load(self.ledger.spark, segment_dirs, schema),
            committed_offset,
            latest_offset,
        )

    def commit(self, offset: int) -> None:
        """Drop all messages up to and including ``offset``. Commits are idempotent; a rejected one changes nothing."""
        spark = self.ledger.spark
        committed_offset = self.committed()
        latest_offset = self.newest()
        if not committed_offset <= offset <= latest_offset:
            raise CommitRefused(
                f"{self.consumer} can commit from {committed_offset} to {latest_offset}, not {offset}"
            )
        if offset == committed_offset:
            return
        # Persist the commit before deleting anything, so a crash can leave stale files but never lose data.
        if create(spark, self._commit_file(offset)):
            mark_temporary(self._commit_file(offset))
        discard(spark, self._commit_file(committed_offset))

        segments = self._segments()
        segment_end = min(
            (last_offset for last_offset in segments if last_offset >= offset),
            default=offset,
        )
        if segment_end > offset:
            uncommitted_df = slice_feed(
                spark.read.parquet(segments[segment_end]), offset
            )
            self._store(uncommitted_df, f"{self.consumer.label}-{offset + 1:020d}-rest")
        for segment_dir in self._spent(offset):
            discard(spark, segment_dir)
        for name, load_dir in self._loads.listed().items():
            # An empty batch may still be waiting for its ledger records.
            if (
                not list_names(spark, load_dir)
                and name < f"{self.consumer.label}-{offset + 1:020d}"
            ):
                self._loads.discard(name)

    def publish(self, messages: DataFrame, batch_name: str) -> DataFrame:
        raise InvalidOption(
            "a buffer holds each offset once, so it takes messages only from its running feed"
        )

    @contextmanager
    def deliver(
        self, messages: DataFrame, batch_name: str, check: PreCommitCheck
    ) -> Iterator[Delivery]:
        check()
        load_dir = self._store(messages, batch_name, check)
        yield Delivery(
            load(messages.sparkSession, [load_dir], messages.schema),
            committed=self.committed(),
        )
        if not list_names(self.ledger.spark, load_dir):
            self._loads.discard(batch_name)

    def expired(self, spark: SparkSession, is_recorded: IsRecorded) -> list[str]:
        """Return the paths of committed or rewritten segments that have not been deleted yet."""
        return self._spent(self.committed())

    @property
    def _loads(self) -> LoadStore:
        return LoadStore(self.ledger.spark, self.path, self.ledger.renames)

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _commit_file(self, offset: int) -> str:
        return f"{self._commits}/{offset + 1:020d}"

    def _store(
        self, messages: DataFrame, name: str, check: PreCommitCheck | None = None
    ) -> str:
        """Write the messages unless an earlier attempt already did, and return their directory."""
        max_offset = F.lit(messages.agg(F.max("row_offset")).first()[0]).cast("long")
        last_offset = F.least(
            (get_chunk_number(0, self.rows_per_segment) + 1) * self.rows_per_segment
            - 1,
            max_offset,
        )
        was_created = self._loads.publish(
            messages.withColumn(_SEGMENT_COLUMN, last_offset),
            name,
            check,
            [_SEGMENT_COLUMN],
            is_temporary=True,
        )
        load_dir = self._loads.find(name)
        for segment in list_names(self.ledger.spark, load_dir) if was_created else ():
            mark_temporary(f"{load_dir}/{segment}")
        return load_dir

    def _stored(self) -> list[tuple[int, str]]:
        """Return each segment's last offset and path. Load names sort by offset, so a rewrite follows its original."""
        return [
            (int(segment.removeprefix(f"{_SEGMENT_COLUMN}=")), f"{load_dir}/{segment}")
            for load_dir in self._loads.listed().values()
            for segment in list_names(self.ledger.spark, load_dir)
        ]

    def _segments(self) -> dict[int, str]:
        return dict(self._stored())

    def _spent(self, committed_offset: int) -> list[str]:
        all_segments = self._stored()
        current_segments = dict(all_segments)
        return [
            path
            for last_offset, path in all_segments
            if last_offset <= committed_offset or path != current_segments[last_offset]
        ]
