"""The feed: a streaming query that publishes a table's due windows to a topic and records them in the ledger.

Each batch is claimed, published and then committed. If the job crashes in between, the next instance
finds the claim and resends the same windows with the same offsets. All of this state is stored with
the ledger, so the Spark checkpoint only schedules batches and can safely be lost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.functions.instants import as_long
from tablefeed.operators.messages import (
    DEDUP_COLUMNS,
    build_batch_puts,
    build_feed_messages,
    pack_rows,
    build_snapshot_messages,
    build_snapshot_put,
)
from tablefeed.operators.verified import VerifiedReplay
from tablefeed.plans.staging import pin, scratch, get_shuffle_partitions
from tablefeed.plans.tasks import run_concurrently
from tablefeed.settings import FeedSpec, InvalidOption, Windows, now_ms
from tablefeed.sources.ledger_store import (
    Ledger,
    LedgerConflict,
    Position,
    get_next_batch_prefix,
    get_resume_offset_and_put_id,
)
from tablefeed.sources.sinks import Delivery, Sink, TopicFolder
from tablefeed.sources.stream import DueWindowsSource, register
from tablefeed.sources.tables import JdbcTable, Table
from tablefeed.streaming.lease import Claim, Lease
from tablefeed.streaming.rereading import Replayer
from tablefeed.streaming.sent_keys import SentKeyStore
from tablefeed.streaming.series import record_series_change, load_restart_state
from tablefeed.streaming.shared_reads import SharedReadCache

log = logging.getLogger(__name__)


class SourceChanged(RuntimeError):
    """Raised when offsets cannot be replayed because their source rows have changed since they were sent."""


@dataclass(frozen=True)
class Feed:
    """A pipeline from a table to a sink for one consumer. ``on_batch`` is called with each new position.

    The start time applies only to the first run; later runs resume from the ledger. Any operation that publishes
    takes over the consumer's lease, fencing off other running instances, which fail before their next send.
    """

    spark: SparkSession
    spec: FeedSpec
    table: Table
    sink: Sink
    ledger: Ledger
    checkpoint: str
    on_batch: Callable[[Position], None] | None = None
    shared_reads: SharedReadCache | None = None

    def start(
        self, clock_ms: int | None = None, poll: str = "1 second"
    ) -> StreamingQuery:
        """Start the streaming query using the wall clock, or a clock fixed at ``clock_ms``.

        Raises :class:`~tablefeed.settings.SettingsChanged` if the ledger has a different window size or jump.
        """
        run = _FeedRun(self, clock_ms)
        options = {
            "asOf": clock_ms,
            "windowsPerBatch": self.spec.windows_per_batch,
            "resumeTime": run.next_start_ms,
        }
        options = run.spec.windows.as_options() | {
            name: value for name, value in options.items() if value is not None
        }
        # Window IDs restart with each series, so each series needs its own checkpoint.
        checkpoint = (
            f"{self.checkpoint}/series-{run.changes}"
            if run.changes
            else self.checkpoint
        )
        return (
            self.spark.readStream.format(register(self.spark, DueWindowsSource))
            .load(**options)
            .writeStream.foreachBatch(run.send)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=poll)
            .start()
        )

    def catch_up(self, clock_ms: int | None = None) -> None:
        """Send all windows due at ``clock_ms`` (default: now) without pausing between batches, then stop."""
        drain(self.start(now_ms() if clock_ms is None else clock_ms, poll="0 seconds"))

    def snapshot(self, num_slices: int, clock_ms: int | None = None) -> None:
        """Send a new consumer the rows whose time is null or before its start time, read in equal slices.

        Windows continue from the next offset. A consumer that already has a position is skipped, so a
        snapshot is never sent twice. Set the ``snapshotSlices`` option to send the snapshot automatically.
        """
        run = _FeedRun(
            replace(self, spec=replace(self.spec, snapshot_slices=num_slices)), clock_ms
        )
        run.prepare()
        if run.position is None:
            raise InvalidOption(
                f"the snapshot of {self.spec.consumer} is not due until the delay after its start"
            )

    def change_windows(self) -> Windows:
        """Migrate the consumer to this feed's window size and jump, and return the new windows, numbered from 0.

        The first new window starts where the last one read ended, so there is no time gap, and offsets continue.
        Existing records are unchanged. Starting with the old settings is rejected afterwards. Stop the feed first.
        """
        return record_series_change(self.ledger, self.spec)

    def repair(
        self, received_df: DataFrame, since_ms: int = 0, clock_ms: int | None = None
    ) -> None:
        """Backfill rows from ``since_ms`` onward that their committed windows missed, using the next offsets.

        ``received_df`` holds the key columns of the rows that were delivered. The ledger stores each repair's
        window, key and digest so that it can be replayed.
        """
        run = _FeedRun(self, clock_ms)
        run.prepare()
        run.repair(received_df, since_ms)

    def replay(self, start: int, end: int) -> DataFrame:
        """Rebuild all messages sent with ``start < row_offset <= end``, including repairs, from the source table.

        Raises :class:`SourceChanged` rather than skipping an offset or returning different content for it.
        """
        messages, mismatches = self.verified_replay(start, end)
        if mismatch := mismatches.orderBy("first_offset").first():
            label = (
                f"the repair at offset {mismatch.first_offset}"
                if mismatch.repaired
                else f"window {mismatch.window_id}"
            )
            sent_count = mismatch.last_offset - mismatch.first_offset + 1
            if sent_count == mismatch.present_rows:
                raise SourceChanged(
                    f"{label} has other content now than when it was sent"
                )
            raise SourceChanged(
                f"{label} had {sent_count} rows when it was sent and has {mismatch.present_rows} now"
            )
        expected_count = min(
            end,
            get_resume_offset_and_put_id(self.ledger.position(self.spec.consumer))[0],
        ) - max(start, -1)
        if expected_count <= 0:
            raise LedgerConflict(
                f"{self.spec.consumer} has sent no offset above {start} and up to {end}"
            )
        if (actual_count := messages.count()) != expected_count:
            raise LedgerConflict(
                f"the ledger of {self.spec.consumer} accounts for {actual_count} of the {expected_count} offsets"
            )
        return messages.orderBy("row_offset")

    def verified_replay(self, start: int, end: int) -> VerifiedReplay:
        """Like :meth:`replay`, but return the messages that pass verification and a report of the mismatches."""
        return Replayer(self.spec, self.table, self.ledger).replay(start, end, now_ms())

    def expired(self) -> list[str]:
        """Return directories left by earlier runs that are safe to delete. Each run cleans up only its own."""
        consumer = self.spec.consumer
        restart_state = load_restart_state(self.ledger, self.spec)

        def is_committed(batch_name: str) -> bool:
            return (
                consumer.label
                < batch_name
                < get_next_batch_prefix(consumer, restart_state.position)
            )

        repair_folders = _repair_copies(self.ledger).loads(self.spark).listed()
        return [
            *self.sink.expired(self.spark, is_committed),
            *SentKeyStore(self.ledger, consumer).expired(
                restart_state.next_start_ms or 0
            ),
            *(
                folder
                for batch_name, folder in repair_folders.items()
                if is_committed(batch_name)
            ),
        ]


def drain(query: StreamingQuery) -> None:
    """Process all available data, then stop the query. Query failures are propagated."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def catch_up_all(feeds: Sequence[Feed], clock_ms: int | None = None) -> None:
    """Catch up several feeds concurrently to the same clock time. A failing feed does not block the others."""
    clock_ms = now_ms() if clock_ms is None else clock_ms
    run_concurrently(
        feeds[0].spark, *(partial(feed.catch_up, clock_ms) for feed in feeds)
    )


def follow(feeds: Sequence[Feed], poll: str = "1 second") -> None:
    """Run the feeds on the wall clock until one fails or is stopped, then stop the rest.

    Failures are propagated so that a supervisor can restart the job.
    """
    queries: list[StreamingQuery] = []
    try:
        for feed in feeds:
            queries.append(feed.start(poll=poll))
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


class _FeedRun:
    """A single run of a feed that holds the consumer's lease and tracks its position across batches."""

    def __init__(self, feed: Feed, clock_ms: int | None):
        # Validate before taking the lease, so a rejected start does not fence off a running instance.
        # Reload afterwards, since that instance can advance until it loses the lease.
        load_restart_state(feed.ledger, feed.spec)
        self.lease = Lease.take(feed.ledger, feed.spec.consumer)
        windows, self.position, self.next_start_ms, self.unfinished, self.changes = (
            load_restart_state(feed.ledger, feed.spec)
        )
        self.feed = feed
        self.spec = replace(feed.spec, windows=windows)
        self.clock_ms = clock_ms
        if feed.shared_reads:
            feed.shared_reads.advance(
                self.spec, windows.first_from(self.next_start_ms or 0)
            )

    def send(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from :class:`DueWindowsSource`, which has at most one row."""
        window_ids = None
        for start_ms, first_window, stop_window in batch_df.collect():
            self.spec = replace(
                self.spec, windows=replace(self.spec.windows, start_ms=start_ms)
            )
            window_ids = range(first_window, stop_window)
        self.prepare()
        for sub_batch in (
            self._parts(self._unrecorded(window_ids)) if window_ids else ()
        ):
            self._send_windows(self.spec, sub_batch)

    def prepare(self) -> None:
        """Before any new batch, recover a batch claimed by an earlier run or send the snapshot if it is due."""
        claim = self.unfinished
        windows = self.spec.windows
        is_snapshot_due = self._now() >= windows.start_ms + 1000 * windows.delay_s
        if claim:
            spec = replace(self.spec, windows=replace(windows, start_ms=claim.start_ms))
            if claim.kind == "windows":
                self._send_windows(spec, range(claim.first_window, claim.stop_window))
            elif claim.kind == "snapshot":
                self._send_snapshot(spec)
            else:
                self._send_repairs(spec)
            self.unfinished = None
        elif self.spec.snapshot_slices and not self.position and is_snapshot_due:
            self._send_snapshot(self.spec)

    def repair(self, received_df: DataFrame, since_ms: int) -> None:
        """Send missed rows, staging the messages before claiming them because a later run cannot recompute them."""
        feed = self.feed
        last_offset = get_resume_offset_and_put_id(self.position)[0]
        with scratch(feed.spark):
            messages = Replayer(self.spec, feed.table, feed.ledger).missed(
                received_df, since_ms, last_offset, self._now()
            )
            if messages.isEmpty():
                return
            _repair_copies(feed.ledger).publish(
                messages, self._next_batch(), self.lease.check, is_temporary=True
            )
        self._send_repairs(self.spec)

    def _send_windows(self, spec: FeedSpec, window_ids: range) -> None:
        feed = self.feed
        windows = spec.windows
        clock_ms = self._now()
        (last_offset, put_id), (low_ms, high_ms) = get_resume_offset_and_put_id(
            self.position
        ), windows.span(window_ids)
        key_store = SentKeyStore(feed.ledger, spec.consumer)
        next_start_ms = windows.start_of(window_ids.stop)
        with scratch(feed.spark):
            source_df, sent_keys_df = self._read(spec, window_ids, clock_ms), None
            if spec.once_per_key:
                schema = (
                    pack_rows(source_df, spec)
                    .withColumn("row_digest", as_long(None))
                    .select(*DEDUP_COLUMNS)
                    .schema
                )
                sent_keys_df = key_store.read(
                    low_ms, self.position.window_end_ms if self.position else -1, schema
                )
            messages = build_feed_messages(
                source_df, spec, window_ids, clock_ms, last_offset, sent_keys_df
            )
            with self._published(
                messages,
                _build_claim("windows", spec, window_ids),
                f"{low_ms}-{high_ms}",
            ) as delivery:
                if spec.once_per_key:
                    key_store.add(delivery.messages, high_ms, next_start_ms)
                self._record(
                    build_batch_puts(
                        delivery.messages,
                        spec,
                        window_ids,
                        clock_ms,
                        last_offset,
                        put_id,
                    ),
                    delivery,
                )
        if spec.once_per_key:
            key_store.forget(low_ms, next_start_ms)
        if feed.shared_reads:
            feed.shared_reads.advance(spec, window_ids.stop)
        self._moved_on(next_start_ms, f"windows {window_ids[0]} to {window_ids[-1]}")

    def _send_snapshot(self, spec: FeedSpec) -> None:
        feed = self.feed
        cutoff_ms = spec.windows.start_ms
        clock_ms = self._now()
        num_slices = spec.snapshot_slices or get_shuffle_partitions(feed.spark)
        with scratch(feed.spark):
            history_df = pin(
                feed.table.history(
                    feed.spark,
                    spec.time_column,
                    spec.key_columns,
                    cutoff_ms,
                    num_slices,
                )
            )
            messages = build_snapshot_messages(history_df, spec, clock_ms)
            with self._published(
                messages, _build_claim("snapshot", spec), f"snapshot-{cutoff_ms}"
            ) as delivery:
                self._record(
                    build_snapshot_put(delivery.messages, spec, clock_ms), delivery
                )
        self._moved_on(cutoff_ms, "its snapshot")

    def _send_repairs(self, spec: FeedSpec) -> None:
        spark = self.feed.spark
        ledger = self.feed.ledger
        batch_name = self._next_batch()
        staged_repairs = _repair_copies(ledger)
        with self._published(
            spark.read.parquet(staged_repairs.batches(spark)[batch_name]),
            _build_claim("repair", spec),
            "repair",
        ) as delivery:
            ledger.add_repairs(
                delivery.messages.withColumn(
                    "receipt", F.lit(delivery.receipt).cast("string")
                ),
                batch_name,
            )
            self.position = ledger.position(spec.consumer)
        staged_repairs.loads(spark).discard(batch_name)
        self._moved_on(self.next_start_ms, "repairs")

    @contextmanager
    def _published(
        self, messages: DataFrame, claim: Claim, suffix: str
    ) -> Iterator[Delivery]:
        """Claim and publish the next batch, yielding the delivery for the caller to commit to the ledger."""
        claimed_position = self.position
        batch_name = f"{self._next_batch()}-{suffix}"
        with self.feed.sink.deliver(
            messages, batch_name, partial(self.lease.claim, claimed_position, claim)
        ) as delivery:
            self.lease.check()
            yield delivery
        self.lease.release(claimed_position)

    def _record(self, puts: DataFrame, delivery: Delivery) -> None:
        last_offset, put_id = get_resume_offset_and_put_id(self.position)
        ack_columns = {
            "receipt": F.lit(delivery.receipt).cast("string"),
            "committed_offset": F.coalesce(
                as_long(delivery.committed), "committed_offset"
            ),
        }
        self.position = self.feed.ledger.advance(
            self.spec.consumer, puts.withColumns(ack_columns), put_id, last_offset
        )

    def _moved_on(self, next_start_ms: int, description: str) -> None:
        self.next_start_ms = next_start_ms
        log.info(
            "%s sent %s, up to offset %d",
            self.spec.consumer,
            description,
            self.position.end_offset,
        )
        if self.feed.on_batch:
            self.feed.on_batch(self.position)

    def _read(self, spec: FeedSpec, window_ids: range, clock_ms: int) -> DataFrame:
        """Read the windows' source rows, materializing JDBC results because sorting scans its input twice."""
        feed = self.feed
        if feed.shared_reads:
            return feed.shared_reads.rows(spec, window_ids, clock_ms)
        df = feed.table.scan(
            feed.spark, spec.time_column, *spec.windows.span(window_ids)
        )
        return pin(df) if isinstance(feed.table, JdbcTable) else df

    def _parts(self, window_ids: range) -> list[range]:
        """Split windows into sub-batches of at most ``rows_per_batch`` rows, unless a single window exceeds it."""
        spec = self.spec
        if spec.rows_per_batch is None or len(window_ids) <= 1:
            return [window_ids] if window_ids else []
        counts = self.feed.table.window_counts(
            self.feed.spark, spec.time_column, spec.windows, window_ids
        )
        boundaries = [window_ids.start]
        batch_row_count = 0
        for window_id, count in zip(window_ids, counts):
            if (
                batch_row_count
                and count
                and batch_row_count + count > spec.rows_per_batch
            ):
                boundaries.append(window_id)
                batch_row_count = 0
            batch_row_count += count
        return [range(*bounds) for bounds in pairwise([*boundaries, window_ids.stop])]

    def _unrecorded(self, window_ids: range) -> range:
        """Return the batch's uncommitted windows, since a previous run may have crashed after the ledger write."""
        consumer = self.spec.consumer
        windows = self.spec.windows
        next_start_ms = (
            windows.start_ms if self.next_start_ms is None else self.next_start_ms
        )
        first_window = windows.first_from(next_start_ms)
        if (
            first_window < window_ids.start
            or windows.start_of(first_window) != next_start_ms
        ):
            raise LedgerConflict(
                f"the checkpoint of {consumer} continues at {windows.start_of(window_ids.start)} ms and its ledger "
                f"at {next_start_ms} ms; start with a new checkpoint to continue from the ledger"
            )
        return range(first_window, window_ids.stop)

    def _next_batch(self) -> str:
        return get_next_batch_prefix(self.spec.consumer, self.position)

    def _now(self) -> int:
        return now_ms() if self.clock_ms is None else self.clock_ms


def _build_claim(kind: str, spec: FeedSpec, window_ids: range = range(0)) -> Claim:
    return Claim(
        kind,
        spec.windows.start_ms,
        spec.windows.size_s,
        spec.windows.jump_s,
        window_ids.start,
        window_ids.stop,
    )


def _repair_copies(ledger: Ledger) -> TopicFolder:
    return TopicFolder(f"{ledger.path}/_repair_copies", renames=ledger.renames)
