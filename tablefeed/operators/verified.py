"""Replay offsets from a source that may have changed, without ever reusing an offset for different content.

The ledger stores a digest of the messages of each window and each repair. A window is replayed only if
the digests of its current rows, excluding repaired rows, sum to the stored digest. Each repair is looked
up by key and verified independently. Mismatches are reported instead of published.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.digests import summable_digest, message_digest
from tablefeed.functions.json_rows import encode_row
from tablefeed.operators.ledger import CONSUMER_KEY, OFFSET, RECORD_KEY
from tablefeed.operators.messages import WINDOW_COLUMNS
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.numbering import CountedGroups
from tablefeed.plans.staging import pin

_DAMAGE_COLUMNS = (
    *CONSUMER_KEY,
    *WINDOW_COLUMNS,
    "repaired",
    "first_offset",
    "last_offset",
    "present_rows",
)


class VerifiedReplay(NamedTuple):
    """The restored messages, with ``row_offset`` and ``repaired``, and the verification failures.

    ``damage`` has one row per window or repair that failed verification: its consumer and window, the
    ``repaired`` flag, ``first_offset``, ``last_offset`` and its current source row count, ``present_rows``.
    """

    messages: DataFrame
    damage: DataFrame


def verified_replay(
    ranges: DataFrame,
    records: DataFrame,
    repairs: DataFrame,
    read_windows: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> VerifiedReplay:
    """Restore the offsets in ``(after, until]`` for each consumer in ``ranges``.

    ``read_windows`` joins the given windows to their current source rows, which must have ``row_id``, the ``row``
    struct and the ``order`` columns. It is evaluated once, so the published data is the data that was verified.
    Legacy records without a digest are verified by row count only, and legacy repairs always fail verification.
    ``extra_columns`` are copied from ``ranges`` to the messages, for example a topic.
    """
    requested = ranges.groupBy(*CONSUMER_KEY).agg(
        F.collect_set(F.struct("after", "until")).alias("_ranges")
    )

    def filter_requested(rows: DataFrame, first_col: str, last_col: str) -> DataFrame:
        overlaps = F.filter(
            "_ranges",
            lambda r: F.greatest(first_col, r.after + 1) <= F.least(last_col, r.until),
        )
        return rows.withColumn("_ranges", overlaps).where(F.size("_ranges") > 0)

    offset_ranges = lookup_join(
        _to_offset_ranges(records, repairs), requested, CONSUMER_KEY, "first_offset"
    )
    published = pin(filter_requested(offset_ranges, "first_offset", "last_offset"))
    windows = published.groupBy(*RECORD_KEY).agg(
        *(F.max(name).alias(name) for name in ("window_id", "window_end_ms"))
    )
    source_rows = read_windows(windows)
    repair_keys = repairs.select(
        *RECORD_KEY, "row_id", F.col("row_offset").alias("_repair")
    )
    flagged_rows = lookup_join(
        source_rows, repair_keys, [*RECORD_KEY, "row_id"], "row_id", "left"
    ).withColumns(
        {
            "repaired": F.col("_repair").isNotNull(),
            "row_digest": message_digest(encode_row(F.col("row"))),
        }
    )

    # A window's original rows form one contiguous offset range, and each repair forms its own.
    range_key = [*RECORD_KEY, "_repair"]
    groups = CountedGroups.of(flagged_rows.fillna(-1, "_repair"), range_key)
    totals = groups.rows.groupBy(*range_key).agg(
        F.count("*").alias("present_rows"), F.sum(summable_digest()).alias("_digest")
    )
    count_ok = F.col("present_rows") == F.col("last_offset") - F.col("first_offset") + 1
    digest_ok = F.coalesce(F.col("digest") == F.col("_digest"), ~F.col("repaired"))
    checks = pin(
        published.join(totals, range_key, "left")
        .fillna(0, "present_rows")
        .withColumn("_ok", count_ok & digest_ok)
    )

    # Attach all message columns in a single join on the numbering key, to avoid shuffling the rows again.
    verified = checks.where("_ok").select(*range_key, "first_offset", "_ranges")
    if extra_columns:
        verified = lookup_join(
            verified,
            ranges.select(*CONSUMER_KEY, *extra_columns).distinct(),
            CONSUMER_KEY,
            "first_offset",
        )
    restored = lookup_join(
        groups.numbered(order, "_rank"),
        verified,
        range_key,
        "_rank",
        sizes=groups.sizes,
    )
    restored = restored.withColumn(
        "row_offset", F.col("first_offset") + F.col("_rank") - 1
    )
    columns = dict.fromkeys([*OFFSET, "repaired", *source_rows.columns, *extra_columns])
    return VerifiedReplay(
        filter_requested(restored, "row_offset", "row_offset").select(*columns),
        checks.where("NOT _ok").select(*_DAMAGE_COLUMNS),
    )


def _to_offset_ranges(records: DataFrame, repairs: DataFrame) -> DataFrame:
    """Union windows and repairs as offset ranges with a ``digest``. ``_repair`` is a repair's offset, else -1."""
    first_offset = F.col("start_offset") + 1
    offset = F.col("row_offset")
    window_ranges = records.select(
        *CONSUMER_KEY,
        *WINDOW_COLUMNS,
        F.lit(False),
        F.lit(-1),
        first_offset,
        "end_offset",
        "digest",
    )
    repair_ranges = repairs.select(
        *CONSUMER_KEY,
        *WINDOW_COLUMNS,
        F.lit(True),
        offset,
        offset,
        offset,
        summable_digest(),
    )
    names = ("repaired", "_repair", "first_offset", "last_offset", "digest")
    return window_ranges.union(repair_ranges).toDF(
        *CONSUMER_KEY, *WINDOW_COLUMNS, *names
    )
