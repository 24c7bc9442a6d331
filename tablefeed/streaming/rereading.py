"""Re-read a feed's recorded windows to replay them or to find missed rows.

Each ledger record stores its own bounds, so this works across window configuration changes and for snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablefeed.functions.instants import as_long, bound_slot, time_slot
from tablefeed.functions.json_rows import encode_row, named
from tablefeed.operators.ledger import CONSUMER_KEY, RECORD_KEY, SNAPSHOT_WINDOW_ID
from tablefeed.operators.messages import (
    WINDOW_COLUMNS,
    build_messages,
    consumer_columns,
    get_row_key_columns,
    pack_rows,
)
from tablefeed.operators.offsets import to_sortable_column
from tablefeed.operators.rows import get_utc_time
from tablefeed.operators.verified import VerifiedReplay, verified_replay
from tablefeed.plans.joins import interval_join
from tablefeed.plans.numbering import number_rows
from tablefeed.plans.staging import pin, get_shuffle_partitions
from tablefeed.settings import FeedSpec, InvalidOption
from tablefeed.sources.ledger_store import Ledger
from tablefeed.sources.tables import Table


@dataclass(frozen=True)
class Replayer:
    """Rebuilds a feed's messages from its source table and ledger."""

    spec: FeedSpec
    table: Table
    ledger: Ledger

    def __post_init__(self) -> None:
        if self.spec.once_per_key:
            raise InvalidOption(
                "a feed with oncePerKey cannot be re-read, as the table does not tell when a row came"
            )

    def replay(self, start: int, end: int, clock_ms: int) -> VerifiedReplay:
        """Return the messages with ``start < row_offset <= end`` that match what was sent, and a mismatch report."""
        spec, ledger = self.spec, self.ledger
        range_columns = {
            **consumer_columns(spec),
            "after": as_long(start),
            "until": as_long(end),
        }
        verified_rows, mismatches = verified_replay(
            ledger.spark.range(0, 1, numPartitions=1).withColumns(range_columns),
            ledger.records_between(spec.consumer, start, end),
            ledger.repairs(spec.consumer),
            self._rows_in,
            ["row_time", *get_row_key_columns(spec), "row_order"],
        )
        return VerifiedReplay(build_messages(verified_rows, spec, clock_ms), mismatches)

    def missed(
        self, received: DataFrame, since_ms: int, last_offset: int, clock_ms: int
    ) -> DataFrame:
        """Build messages after ``last_offset`` for rows in recorded windows whose keys were neither received nor repaired."""
        spec = self.spec
        if not spec.key_columns:
            raise InvalidOption("a repair needs keyColumns")
        records = self.ledger.records(spec.consumer).where(
            F.col("window_end_ms") >= since_ms
        )
        rows = self._rows_in(records.select(*CONSUMER_KEY, *WINDOW_COLUMNS))
        received_keys = received.select(
            F.struct(*map(named, spec.key_columns)).alias("row_key")
        )
        missed_rows = pin(
            rows.where(
                F.coalesce(
                    time_slot(get_utc_time(rows, "row_time"))
                    >= bound_slot(as_long(since_ms)),
                    F.lit(True),
                )
            )
            .join(received_keys, "row_key", "left_anti")
            .join(
                self.ledger.repairs(spec.consumer), [*RECORD_KEY, "row_id"], "left_anti"
            )
        )
        numbered_rows = number_rows(
            missed_rows,
            ["window_start_ms", "row_time", "row_key"],
            "row_offset",
            last_offset + 1,
        )
        return build_messages(numbered_rows, spec, clock_ms, "row_id")

    def _rows_in(self, windows: DataFrame) -> DataFrame:
        """Join each window to the packed source rows that currently fall within it."""
        spark = self.ledger.spark
        spec = self.spec
        window_start = F.col("window_start_ms")
        windows = pin(windows)
        min_start_ms, max_end_ms, snapshot_cutoff_ms = windows.agg(
            F.min(F.when(window_start != SNAPSHOT_WINDOW_ID, window_start)),
            F.max(F.when(window_start != SNAPSHOT_WINDOW_ID, F.col("window_end_ms"))),
            F.max(F.when(window_start == SNAPSHOT_WINDOW_ID, F.col("window_end_ms"))),
        ).first()
        rows = self._identified(
            self.table.scan(spark, spec.time_column, min_start_ms or 0, max_end_ms or 0)
        )
        window_rows = interval_join(
            rows,
            windows.where(window_start != SNAPSHOT_WINDOW_ID),
            CONSUMER_KEY,
            at=time_slot(get_utc_time(rows, "row_time")),
            low=bound_slot(window_start),
            high=bound_slot(F.col("window_end_ms")) - int(spec.windows.half_open),
            spread_by="row_id",
        )
        if snapshot_cutoff_ms is not None:
            num_slices = spec.snapshot_slices or get_shuffle_partitions(spark)
            snapshot_rows = self.table.history(
                spark,
                spec.time_column,
                spec.key_columns,
                snapshot_cutoff_ms,
                num_slices,
            ).select("row.*")
            snapshot_bounds = dict(
                zip(
                    WINDOW_COLUMNS,
                    map(as_long, (None, SNAPSHOT_WINDOW_ID, snapshot_cutoff_ms)),
                )
            )
            window_rows = window_rows.unionByName(
                self._identified(snapshot_rows).withColumns(snapshot_bounds),
                allowMissingColumns=True,
            )
        return window_rows.withColumn(
            "row_order", to_sortable_column(window_rows.schema["row"])
        )

    def _identified(self, rows: DataFrame) -> DataFrame:
        rows = pack_rows(rows, self.spec)
        return rows.withColumns(
            {**consumer_columns(self.spec), "row_id": _derive_row_id(rows)}
        )


def _derive_row_id(rows: DataFrame) -> Column:
    """Return the row's ID in the ledger: its key if that is a single non-null integer, otherwise a hash."""
    struct_column = "row_key" if "row_key" in rows.columns else "row"
    first_field, *other_fields = rows.schema[struct_column].dataType
    row_hash = F.xxhash64(encode_row(F.col(struct_column)))
    if other_fields or not isinstance(first_field.dataType, IntegralType):
        return row_hash
    return F.coalesce(as_long(F.col(struct_column)[first_field.name]), row_hash)
