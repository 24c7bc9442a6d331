"""Decode and profile published records, and reconcile them with the source.

``records`` are broker records with ``topic``, ``topic_partition``, ``topic_offset``,
``appended_at`` and ``payload``. Payloads are parsed strictly, and only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.instants import to_micros
from tablefeed.functions.payloads import (
    all_members,
    with_columns_evaluated_once,
    has_member,
    integer_member,
    json_kind,
    string_member,
    time_member,
    typed_member,
    with_parsed_body,
    with_members,
)
from tablefeed.operators.ledger import CONSUMER_KEY, RECORD_KEY, get_current_records
from tablefeed.operators.recovery import rows_in_windows
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.running import with_preceding_aggregate
from tablefeed.plans.staging import pin

BROKER_POSITION = ("topic", "topic_partition", "topic_offset")
ARRIVAL_ORDER = ("appended_at", "topic_partition", "topic_offset")

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 8 KB per topic and day.
_SKETCH_BITS = 14


def parse_valid_records(
    records: DataFrame, key_member: str, **members: Column
) -> DataFrame:
    """Keep records whose payload is a JSON object with an integer key, adding ``row_id`` and ``members``."""
    return with_members(records, row_id=integer_member(key_member), **members).where(
        F.col("row_id").isNotNull()
    )


def decode_records(
    records: DataFrame, schema: StructType, key_member: str
) -> DataFrame:
    """Decode payloads against ``schema``, adding a ``verdict`` and, if it is 'ok', the typed ``row``."""
    row = F.struct(
        *(
            typed_member(field.name, field.dataType).alias(field.name)
            for field in schema
        )
    )
    type_mismatches = F.array(
        *(F.col("row")[name].isNull() & has_member(name) for name in schema.names)
    )
    status = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col("body").isNull(), "not_object")
        .when(F.col("row")[key_member].isNull(), "no_id")
        .when(F.array_contains(type_mismatches, True), "bad_field")
        .otherwise("ok")
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(with_parsed_body(records), row=row), verdict=status
    ).select(
        *records.columns,
        "verdict",
        F.when(F.col("verdict") == "ok", F.col("row")).alias("row"),
    )


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Count the JSON objects that contain each top-level member, per topic, day and JSON type."""
    day_key = ["topic", "append_date"]
    members = F.map_entries(all_members())
    # Append a null member to each object so that the same aggregation also counts the objects.
    counts = pin(
        with_parsed_body(records)
        .where(F.col("body").isNotNull())
        .select(
            "topic",
            F.to_date("appended_at").alias("append_date"),
            F.inline(F.array_append(members, None)),
        )
        .groupBy(
            *day_key,
            F.col("key").alias("member"),
            json_kind(F.col("value")).alias("kind"),
        )
        .agg(F.count("*").alias("records"))
    )
    object_counts = counts.where(F.col("member").isNull()).select(
        *day_key, F.col("records").alias("_objects")
    )
    return lookup_join(
        counts.where(F.col("member").isNotNull()), object_counts, day_key, "member"
    ).select(
        *day_key,
        "member",
        "kind",
        "records",
        (F.col("records") / F.col("_objects")).alias("share"),
    )


def audit_event_order(records: DataFrame, time_name: str) -> DataFrame:
    """Report the count and maximum lag of out-of-order events per topic partition and source table."""
    group_key = ["topic", "topic_partition", "table_name"]
    parsed = with_members(
        records, table_name=string_member("table_name"), _time=time_member(time_name)
    )
    events = pin(
        parsed.select(
            *group_key, "topic_offset", to_micros(F.col("_time")).alias("_at")
        ).dropna()
    )
    lag_us = F.greatest(F.col("_latest") - F.col("_at"), F.lit(0))
    return (
        with_preceding_aggregate(
            events,
            group_key,
            "topic_offset",
            "_latest",
            F.max,
            F.col("_at"),
            is_sparse=True,
        )
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag_us > 0).alias("out_of_order"),
            F.max(lag_us).alias("max_step_back_us"),
        )
    )


def estimate_duplicates(records: DataFrame, key_member: str) -> DataFrame:
    """Count messages and estimate distinct rows per topic, for each day and overall (period 'all').

    Only one HyperLogLog sketch per topic and day is shuffled, and the daily sketches are merged for the total.
    """
    daily_sketches = (
        parse_valid_records(records, key_member)
        .groupBy("topic", F.to_date("appended_at").alias("_day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("row_id", _SKETCH_BITS).alias("_ids"),
        )
    )
    distinct_estimate = F.greatest(
        F.least(F.hll_sketch_estimate("_ids"), "messages"), F.lit(1)
    )
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(F.col("_day").cast("string"), F.lit("all")))
        )
        .groupBy("topic", "period")
        .agg(F.sum("messages").alias("messages"), F.hll_union_agg("_ids").alias("_ids"))
        .select("topic", "period", "messages", distinct_estimate.alias("distinct_rows"))
        .withColumn("duplicate_share", 1 - F.col("distinct_rows") / F.col("messages"))
    )


def reconcile_deliveries(
    consumers: DataFrame,
    puts: DataFrame,
    rows: DataFrame,
    records: DataFrame,
    key_member: str,
) -> DataFrame:
    """Return rows whose delivery count on a consumer's topic differs from the count its ledger windows imply."""
    routes = consumers.select(*CONSUMER_KEY, "topic")
    ledger_records = get_current_records(
        puts.select(*RECORD_KEY, "window_end_ms", "put_id")
    )
    windows = lookup_join(ledger_records, routes, CONSUMER_KEY, "window_start_ms")
    expected = rows_in_windows(rows, windows).select(
        *CONSUMER_KEY, "row_id", F.lit(1).alias("expected")
    )
    delivery_counts = (
        parse_valid_records(records, key_member, table_name=string_member("table_name"))
        .groupBy("topic", "table_name", "row_id")
        .agg(F.count("*").alias("delivered"))
    )
    delivered = lookup_join(
        delivery_counts, routes, ["topic", "table_name"], "row_id"
    ).drop("topic")
    finding = (
        F.when(F.col("delivered") == 0, "missing")
        .when(F.col("expected") == 0, "unexpected")
        .when(F.col("delivered") < F.col("expected"), "short")
        .otherwise("duplicated")
    )
    return (
        expected.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*CONSUMER_KEY, "row_id")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("expected", "delivered")
            )
        )
        .where(F.col("expected") != F.col("delivered"))
        .withColumn("finding", finding)
    )


def find_changes_after_delivery(
    records: DataFrame,
    source: DataFrame,
    key_column: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return rows whose latest message on a topic no longer matches the source.

    A time-window feed publishes a row when its window is due, so it never captures a later update or
    delete. Each compared column is returned as ``sent_<name>`` and ``current_<name>``.
    """
    sent_cols = {
        f"sent_{name}": typed_member(name, source.schema[name].dataType)
        for name in compare_columns
    }
    messages = parse_valid_records(records, key_column, **sent_cols).select(
        "topic", "row_id", *ARRIVAL_ORDER, *sent_cols
    )
    current = source.select(
        F.col(key_column).alias("row_id"),
        F.lit(True).alias("_exists"),
        *(F.col(name).alias(f"current_{name}") for name in compare_columns),
    )
    column_pairs = [(f"sent_{name}", f"current_{name}") for name in compare_columns]
    has_changed = F.array_contains(
        F.array(*(~F.col(old).eqNullSafe(F.col(new)) for old, new in column_pairs)),
        True,
    )
    change_type = F.when(F.col("_exists").isNull(), "deleted").when(
        has_changed, "updated"
    )
    return (
        get_top_row_per_key(messages, ["topic", "row_id"], ARRIVAL_ORDER)
        .join(current, "row_id", "left")
        .select(
            "topic",
            "row_id",
            change_type.alias("change"),
            *chain.from_iterable(column_pairs),
        )
        .where(F.col("change").isNotNull())
    )
