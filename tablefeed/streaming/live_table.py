"""Materialized tables maintained by streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.sources.upsert_table import UpsertTable
from tablefeed.streaming.checkpoints import has_open_batch

# Compaction threshold: the number of loads a reader may have to merge before the stream compacts them.
OPEN_LOADS = 16


@dataclass(frozen=True)
class LiveTable:
    """A restartable streaming query and a reader for the table it maintains.

    The checkpoint is stored in the table's directory. Batch IDs are used as the table's load numbers,
    so the checkpoint and the table are only valid together.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a query that keeps the table up to date until it is stopped."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available input, then stop and return the table."""
        run_until_caught_up(self.writer)
        return self.read()


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a query over all currently available input.

    If the query reads a table stream, Spark's ``availableNow`` trigger runs a single batch. After a crash,
    that only retries the interrupted batch, so a second run is needed.
    """
    for _ in range(1 + has_open_batch(writer)):
        writer.trigger(availableNow=True).start().awaitTermination()


def build_foreach_batch_writer(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch and its ID, checkpointing under ``path``."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/_checkpoint"
    )


def upsert_batch(table: UpsertTable, rows: DataFrame, batch_id: int) -> bool:
    """Upsert a batch idempotently, compact the table as needed, and return whether the batch was new."""
    is_new = table.upsert(rows, batch_id)
    table.compact(OPEN_LOADS)
    return is_new


def materialize_aggregate(
    aggregate: DataFrame, key_columns: Sequence[str], path: str
) -> LiveTable:
    """Materialize a streaming aggregation as a table. Each batch writes only the groups it updated."""
    schema = aggregate.withColumn("_batch", F.lit(0).cast("long")).schema
    table = UpsertTable(
        aggregate.sparkSession,
        path,
        schema,
        lambda rows: get_top_row_per_key(rows, key_columns, ["_batch"]),
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if not upsert_batch(
            table, updates.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id
        ):
            # Force evaluation: Spark commits the state of a retried batch only if the batch is computed.
            updates.write.format("noop").mode("append").save()

    return LiveTable(
        build_foreach_batch_writer(aggregate, path, process_batch).outputMode("update"),
        lambda: table.read().drop("_batch"),
    )
