"""Ingest a topic into tables, handling duplicate and out-of-order messages.

Duplicates can arrive arbitrarily far apart, so no watermark could bound a state store. The target table
holds the state instead: each batch is reduced to one row per key, map-side first, and then upserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.json_rows import decode_row, named
from tablefeed.functions.payloads import (
    integer_member,
    string_member,
    time_member,
    with_members,
)
from tablefeed.operators.topics import ARRIVAL_ORDER
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.tasks import run_concurrently
from tablefeed.sources.folders import publish_once
from tablefeed.sources.upsert_table import UpsertTable
from tablefeed.streaming.live_table import (
    LiveTable,
    upsert_batch,
    build_foreach_batch_writer,
)


def deduplicate_records(records: DataFrame, key_field: str, path: str) -> LiveTable:
    """Deduplicate by topic and ``row_id``, keeping the earliest appended record and counting occurrences in ``copies``.

    Records without a parseable key are quarantined unchanged in ``_unreadable`` under ``path``.
    """
    spark = records.sparkSession
    value_columns = [*ARRIVAL_ORDER, "payload"]

    def select_with_count(batch: DataFrame) -> DataFrame:
        return batch.select(
            "topic", "row_id", *value_columns, F.lit(1).cast("long").alias("copies")
        )

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        first_record = F.min(F.struct(*value_columns)).alias("_first")
        merged = rows.groupBy("topic", "row_id").agg(
            first_record, F.sum("copies").alias("copies")
        )
        return merged.select("topic", "row_id", "_first.*", "copies")

    keyed_records = with_members(records, row_id=integer_member(key_field))
    table = UpsertTable(
        spark, path, select_with_count(keyed_records).schema, merge_duplicates
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        has_valid_key = F.col("row_id").isNotNull()
        batch.persist()
        try:
            run_concurrently(
                batch.sparkSession,
                lambda: upsert_batch(
                    table, select_with_count(batch.where(has_valid_key)), batch_id
                ),
                lambda: publish_once(
                    batch.where(~has_valid_key).drop("row_id"),
                    f"{path}/_unreadable/{batch_id:012d}",
                ),
            )
        finally:
            batch.unpersist()

    return LiveTable(
        build_foreach_batch_writer(keyed_records, path, process_batch), table.read
    )


def track_latest_states(
    records: DataFrame,
    entity_field: str,
    key_field: str,
    time_field: str,
    string_fields: Sequence[str],
    path: str,
) -> LiveTable:
    """Keep the latest message per topic and entity, ordered by event time with ties going to the highest key.

    A late-arriving older message never overwrites a newer one.
    """
    fields = {
        entity_field: integer_member(entity_field),
        key_field: integer_member(key_field),
        time_field: time_member(time_field),
        **{name: string_member(name) for name in string_fields},
    }
    parsed = with_members(records, **fields).select("topic", *fields, *ARRIVAL_ORDER)
    states = parsed.dropna(subset=[entity_field, key_field, time_field])
    key_columns = ["topic", entity_field]
    order_columns = [time_field, key_field, *ARRIVAL_ORDER]
    table = UpsertTable(
        records.sparkSession,
        path,
        states.schema,
        lambda rows: get_top_row_per_key(rows, key_columns, order_columns),
    )
    writer = build_foreach_batch_writer(
        states, path, lambda batch, batch_id: upsert_batch(table, batch, batch_id)
    )
    return LiveTable(writer, lambda: table.read().drop(*ARRIVAL_ORDER))


class Replica:
    """A typed replica of a table, built only from its feed's messages.

    The message with the highest offset is kept for each key, so applying messages is idempotent.
    """

    def __init__(self, template: DataFrame, key_columns: Sequence[str], path: str):
        self._schema: StructType = template.schema
        storage_schema = StructType(list(self._schema)).add("_offset", "long")
        self._table = UpsertTable(
            template.sparkSession,
            path,
            storage_schema,
            lambda rows: get_top_row_per_key(rows, key_columns, ["_offset"]),
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch of messages. Can be passed directly to ``foreachBatch``."""
        rows = messages.select(
            decode_row(F.col("value"), self._schema).alias("row"), "row_offset"
        )
        upsert_batch(
            self._table,
            rows.select("row.*", F.col("row_offset").alias("_offset")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*map(named, self._schema.names))
