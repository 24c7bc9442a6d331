"""Build the messages for one batch of a feed, and the ledger puts that record them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.functions.digests import summable_digest, message_digest
from tablefeed.functions.grid import WindowGrid
from tablefeed.functions.instants import as_long, floor_div, from_ms
from tablefeed.functions.json_rows import encode_row
from tablefeed.operators.ledger import (
    CONSUMER_KEY,
    NO_OFFSET,
    OFFSET,
    SNAPSHOT_WINDOW_ID,
)
from tablefeed.operators.offsets import (
    assign_offsets,
    count_per_window,
    with_offset_range,
)
from tablefeed.operators.rows import to_row_struct
from tablefeed.operators.windows import assign_windows, with_window_bounds
from tablefeed.plans.groups import explode_range
from tablefeed.plans.spans import any_of
from tablefeed.plans.staging import pin
from tablefeed.settings import FeedSpec

WINDOW_COLUMNS = ("window_id", "window_start_ms", "window_end_ms")
# Message columns that must be retained to avoid sending the same row again.
DEDUP_COLUMNS = ("row_key", "row_time", "row_digest")


def to_json_messages(
    numbered: DataFrame, clock_ms: int, *passthrough_columns: str
) -> DataFrame:
    """Build JSON messages with null keys from rows with the consumer key, ``row_offset``, ``topic`` and a ``row`` struct."""
    return numbered.select(
        *OFFSET,
        *passthrough_columns,
        "topic",
        F.lit(None).cast("binary").alias("key"),
        encode_row(F.col("row")).alias("value"),
        from_ms(clock_ms).alias("sent_at"),
    ).withColumn("row_digest", message_digest(F.col("value")))


def pack_rows(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Pack a table's columns into a ``row`` struct to avoid name collisions with the feed's own columns.

    Also adds ``row_time`` and, if the feed has key columns, a ``row_key`` struct.
    """
    return _with_time_and_key(rows.select(to_row_struct(rows).alias("row")), spec)


def build_messages(
    numbered: DataFrame, spec: FeedSpec, clock_ms: int, *passthrough_columns: str
) -> DataFrame:
    """Build a feed's messages from packed rows that already have windows and offsets.

    Rows are serialized to JSON last, which keeps the field names out of the shuffles.
    """
    numbered = numbered.withColumns(
        {**consumer_columns(spec), "topic": F.lit(spec.topic)}
    )
    return to_json_messages(
        numbered,
        clock_ms,
        *WINDOW_COLUMNS,
        "row_time",
        *get_row_key_columns(spec),
        *passthrough_columns,
    )


def build_feed_messages(
    rows: DataFrame,
    spec: FeedSpec,
    window_ids: range,
    clock_ms: int,
    after: int = NO_OFFSET,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Build the messages for ``window_ids`` in offset order, starting at offset ``after + 1``.

    If ``sent`` provides the :data:`DEDUP_COLUMNS` of earlier messages, :func:`deduplicate_by_key` is applied first.
    """
    windowed = assign_windows(
        pack_rows(rows, spec), "row_time", spec.windows, window_ids
    )
    if sent is not None:
        windowed = deduplicate_by_key(windowed, sent)
    numbered = assign_offsets(windowed, "row_time", get_row_key_columns(spec), after)
    return build_messages(
        with_window_bounds(numbered, WindowGrid.of(spec.windows)), spec, clock_ms
    )


def build_snapshot_messages(
    history: DataFrame, spec: FeedSpec, clock_ms: int
) -> DataFrame:
    """Build a feed's initial snapshot from the ``slice_no`` and ``row`` of the rows that no window can cover.

    The messages have null window columns. Offsets are assigned by time and key, with nulls first.
    """
    rows = _with_time_and_key(history.select("row", "slice_no"), spec).withColumns(
        dict.fromkeys(WINDOW_COLUMNS, as_long(None))
    )
    return build_messages(
        assign_offsets(rows, "row_time", get_row_key_columns(spec)),
        spec,
        clock_ms,
        "slice_no",
    )


def deduplicate_by_key(windowed: DataFrame, sent: DataFrame) -> DataFrame:
    """Keep one row for each key that is not in ``sent``, from the earliest window that contains it.

    A key with a null field cannot identify a row. Such rows are matched on their full content instead,
    and emitted once for each copy in the table beyond the number already sent.
    """
    has_null_key = any_of(
        F.col("row_key")[name].isNull()
        for name in windowed.schema["row_key"].dataType.names
    )

    def build_dedup_key(digest: Column) -> Column:
        content = F.struct("row_time", digest.alias("row_digest"))
        return F.struct(
            "row_key", F.when(has_null_key, content).alias("content")
        ).alias("identity")

    first_occurrences = windowed.groupBy(
        build_dedup_key(message_digest(encode_row(F.col("row"))))
    ).agg(
        F.min_by(F.struct(*windowed.columns), F.struct("window_id", "row_time")).alias(
            "first"
        ),
        floor_div(F.count("*"), F.max("window_id") - F.min("window_id") + 1).alias(
            "copies"
        ),
    )
    expected_copies = F.when(F.col("identity.content").isNull(), 1).otherwise(
        F.col("copies")
    )
    unsent = pin(
        first_occurrences.join(
            sent.groupBy(build_dedup_key(F.col("row_digest"))).count(),
            "identity",
            "left",
        )
        .select(
            "first.*", (expected_copies - F.coalesce("count", F.lit(0))).alias("_owed")
        )
        .where(F.col("_owed") > 0)
    )
    extra_copies = explode_range(unsent, ["row_time"], F.col("_owed") - 1, "_copy")
    return unsent.select(*windowed.columns).union(
        extra_copies.select(*windowed.columns)
    )


def build_batch_puts(
    messages: DataFrame,
    spec: FeedSpec,
    window_ids: range,
    clock_ms: int,
    after: int,
    first_put_id: int,
) -> DataFrame:
    """Build one put per window of a published batch, including empty windows, with the ``digest`` of its messages.

    The per-window counts are summed in a single task; a batch has at most ``windows_per_batch`` of them.
    """
    counts = count_per_window(messages, window_ids, digest=summable_digest()).coalesce(
        1
    )
    batch_window = Window.partitionBy(*CONSUMER_KEY)
    batch_end_offset = after + F.sum("row_count").over(batch_window)
    puts = counts.withColumns(consumer_columns(spec)).withColumns(
        {
            "put_id": F.col("window_id") + (first_put_id - window_ids.start),
            "rows_before": F.sum("row_count").over(batch_window.orderBy("window_id"))
            - F.col("row_count"),
            "batch_start_offset": as_long(after),
            "batch_end_offset": batch_end_offset,
            "committed_offset": batch_end_offset,
            "written_at": from_ms(clock_ms),
            "jump_s": as_long(spec.windows.jump_s),
        }
    )
    return with_offset_range(
        with_window_bounds(puts, WindowGrid.of(spec.windows)), after
    )


def build_snapshot_put(messages: DataFrame, spec: FeedSpec, clock_ms: int) -> DataFrame:
    """Build the single put that records a published snapshot."""
    window_ids = range(SNAPSHOT_WINDOW_ID, SNAPSHOT_WINDOW_ID + 1)
    bounds = {
        "window_start_ms": SNAPSHOT_WINDOW_ID,
        "window_end_ms": spec.windows.start_ms,
    }
    put = build_batch_puts(
        messages.fillna(SNAPSHOT_WINDOW_ID, "window_id"),
        spec,
        window_ids,
        clock_ms,
        NO_OFFSET,
        0,
    )
    return put.withColumns({name: as_long(bound) for name, bound in bounds.items()})


def consumer_columns(spec: FeedSpec) -> dict[str, Column]:
    """Return the feed's consumer key as literal columns."""
    return dict(zip(CONSUMER_KEY, map(F.lit, spec.consumer)))


def get_row_key_columns(spec: FeedSpec) -> list[str]:
    """Return ``["row_key"]`` if the feed has key columns, otherwise an empty list."""
    return ["row_key"] if spec.key_columns else []


def _with_time_and_key(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    key_struct = F.struct(
        *(F.col("row")[name].alias(name) for name in spec.key_columns)
    )
    return rows.withColumns(
        {
            "row_time": F.col("row")[spec.time_column],
            **dict.fromkeys(get_row_key_columns(spec), key_struct),
        }
    )
