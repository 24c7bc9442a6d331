"""Convert the ledger to and from a key-value store layout with seven string cells per row key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import from_ms
from tablefeed.operators.ledger import CONSUMER_KEY, KEY_DIGITS, ledger_key
from tablefeed.operators.offsets import ordered_feed
from tablefeed.plans.joins import lookup_join

# The store's column family, and the column qualifier for each ledger column.
COLUMN_FAMILY = "metadata"
QUALIFIERS = {
    "start_offset": "startCurrentOffset",
    "end_offset": "endCurrentOffset",
    "window_start_ms": "startWindow",
    "window_end_ms": "endWindow",
    "batch_start_offset": "startOffset",
    "batch_end_offset": "endOffset",
    "committed_offset": "lastOffsetCommitted",
}

WRITE_KEYS = ("row_key", "version_ms")
_ROW_KEY_PATTERN = r"\A[^|]+\|[^|]+\|[^|]+\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def to_cells(puts: DataFrame) -> DataFrame:
    """Return the cells of a store keyed by end offset after applying ``puts``, ordered by key and qualifier.

    An empty window has the same end offset as the previous window and therefore overwrites it;
    ``overwritten_windows`` counts the windows overwritten under each key.
    """
    latest_puts = puts.groupBy(ledger_key().alias("row_key")).agg(
        (F.count_distinct("window_start_ms") - 1).alias("overwritten_windows"),
        *(
            F.max_by(column, "put_id").cast("string").alias(qualifier)
            for column, qualifier in QUALIFIERS.items()
        ),
    )
    return (
        ordered_feed(latest_puts, ["row_key"])
        .unpivot(
            ["row_key", "overwritten_windows"],
            sorted(QUALIFIERS.values()),
            "qualifier",
            "cell_value",
        )
        .withColumn("column_family", F.lit(COLUMN_FAMILY))
        .select(
            "row_key", "qualifier", "column_family", "cell_value", "overwritten_windows"
        )
    )


def from_cells(cells: DataFrame) -> DataFrame:
    """Parse exported cells into one typed record per write, with the validation result in ``verdict``.

    Older cell versions are also read, which recovers overwritten windows. A corrupt write
    keeps its key and version, and its parsed columns are null.
    """
    writes = cells.groupBy(*WRITE_KEYS).agg(
        *(
            F.max(F.when(F.col("qualifier") == qualifier, F.col("cell_value"))).alias(
                column
            )
            for column, qualifier in QUALIFIERS.items()
        )
    )
    raw_values = F.array(*QUALIFIERS)
    key_parts = F.split("row_key", r"\|")
    validation_status = (
        F.when(~F.col("row_key").rlike(_ROW_KEY_PATTERN), "bad_key")
        .when(F.exists(raw_values, lambda value: value.isNull()), "incomplete")
        .when(
            F.exists(raw_values, lambda value: ~value.rlike(_INTEGER_PATTERN)),
            "bad_number",
        )
        .when(
            F.get(key_parts, 2) != F.lpad("end_offset", KEY_DIGITS, "0"), "key_mismatch"
        )
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    return writes.withColumn("verdict", validation_status).select(
        *WRITE_KEYS,
        "verdict",
        *(
            F.when(is_valid, F.get(key_parts, index)).alias(column)
            for index, column in enumerate(CONSUMER_KEY)
        ),
        *(
            F.when(is_valid, F.col(column).try_cast("long")).alias(column)
            for column in QUALIFIERS
        ),
    )


def writes_to_puts(writes: DataFrame) -> DataFrame:
    """Convert valid writes to ledger puts. A write's version provides both ``put_id`` and ``written_at``."""
    version = F.col("version_ms")
    written_at = F.when(version.between(0, _MAX_TIMESTAMP_MS), from_ms(version))
    return writes.where(F.col("verdict") == "ok").select(
        version.alias("put_id"),
        *CONSUMER_KEY,
        *QUALIFIERS,
        written_at.alias("written_at"),
    )


def find_corrupt_cells(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the cells of corrupt writes, each with its write's ``verdict``."""
    corrupt_writes = writes.where(F.col("verdict") != "ok").select(
        *WRITE_KEYS, "verdict"
    )
    return lookup_join(cells.distinct(), corrupt_writes, WRITE_KEYS, "qualifier")
