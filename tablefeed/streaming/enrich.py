"""As-of join that enriches each row of one stream with the latest preceding row of another, whichever stream lags.

A stream-stream join would need a watermark, which drops late rows from the lagging stream. Instead, both
streams are written to staging tables and each micro-batch recomputes the results it may have affected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.instants import (
    MICROS_PER_SECOND,
    as_long,
    floor_div,
    to_micros,
)
from tablefeed.operators.rows import get_utc_time, to_row_struct
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.running import aggregate_by_field, with_asof_aggregate
from tablefeed.plans.spans import any_of, compute_covering_spans
from tablefeed.plans.staging import pin, scratch
from tablefeed.sources.upsert_table import UpsertTable
from tablefeed.streaming.live_table import (
    LiveTable,
    upsert_batch,
    build_foreach_batch_writer,
)

_BLOCK_US = 600 * MICROS_PER_SECOND


class JoinSide(NamedTuple):
    """One side of the join: a stream, its integer deduplication key and its event-time column."""

    rows: DataFrame
    key: str
    time: str


def join_latest_matches(
    probes: JoinSide, events: JoinSide, on: str, lookback_s: int, path: str
) -> LiveTable:
    """Build a live table with one row per probe: the ``probe`` struct, its ``matches`` count and the ``latest`` match.

    An event matches if it has the same non-null join key ``on`` and its time is between ``lookback_s``
    seconds before the probe and the probe's time, inclusive. Ties on time go to the highest event key.
    """
    spark = probes.rows.sparkSession
    sides = {
        "probe": _normalize_join_side(probes, on, "probe"),
        "event": _normalize_join_side(events, on, "event").dropna(subset=["on"]),
    }
    staging_tables = {
        name: UpsertTable(spark, f"{path}/_{name}s", side.schema, _deduplicate_and_sort)
        for name, side in sides.items()
    }
    base_schema = sides["probe"].select("key", "probe").schema.add("matches", "long")
    result_schema = base_schema.add(
        "latest", sides["event"].schema["event"].dataType
    ).add("batch_id", "long")
    result_table = UpsertTable(
        spark,
        path,
        result_schema,
        lambda rows: get_top_row_per_key(rows, ["key"], ["batch_id"]),
    )

    @scratch(spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = pin(batch_df)
        new_rows = {
            name: batch_df.where(F.col(name).isNotNull()).select(*side.columns)
            for name, side in sides.items()
        }
        for name, table in staging_tables.items():
            upsert_batch(table, new_rows[name], batch_id)
        affected_probes = _filter_join_candidates(
            staging_tables["probe"].unmerged(), new_rows["event"], 0, lookback_s
        )
        probes_to_update = pin(
            affected_probes.unionByName(new_rows["probe"]).dropDuplicates(["key"])
        )
        candidate_events = pin(
            _filter_join_candidates(
                staging_tables["event"].unmerged(), probes_to_update, lookback_s, 0
            ).dropDuplicates(["key"])
        )
        matched_df = _match_probes_to_events(
            probes_to_update, candidate_events, lookback_s
        ).withColumn("batch_id", as_long(batch_id))
        upsert_batch(result_table, matched_df, batch_id)

    combined_df = sides["probe"].unionByName(sides["event"], allowMissingColumns=True)
    return LiveTable(
        build_foreach_batch_writer(combined_df, path, process_batch),
        lambda: result_table.read().select("probe", "matches", "latest"),
    )


def _normalize_join_side(side: JoinSide, on: str, name: str) -> DataFrame:
    key = as_long(F.col(side.key))
    event_time_us = to_micros(get_utc_time(side.rows, side.time))
    return side.rows.select(
        key.alias("key"),
        F.col(on).alias("on"),
        event_time_us.alias("at"),
        to_row_struct(side.rows).alias(name),
    )


def _deduplicate_and_sort(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["key"]).sortWithinPartitions("at")


def _filter_join_candidates(
    stored_df: DataFrame, other_df: DataFrame, before_s: int, after_s: int
) -> DataFrame:
    """Return stored rows that share a join key with ``other_df``, scanning only the days around its rows."""
    event_time_s = floor_div(F.col("at"), MICROS_PER_SECOND)
    spans = compute_covering_spans(
        other_df, event_time_s - before_s, event_time_s + after_s + 1
    )
    in_spans = any_of(
        F.col("at").between(low * MICROS_PER_SECOND, high * MICROS_PER_SECOND)
        for low, high in spans
    )
    return lookup_join(
        stored_df.where(in_spans), other_df.select("on").distinct(), ["on"], "key"
    )


def _match_probes_to_events(
    probes: DataFrame, events: DataFrame, lookback_s: int
) -> DataFrame:
    """Compute matches from running totals per join key, which avoids a join explosion on hot keys."""
    lookback_bounds = F.array(
        F.col("at") - lookback_s * MICROS_PER_SECOND, F.col("at") + 1
    )
    bounds_df = probes.select(
        "key", "on", "probe", F.posexplode(lookback_bounds).alias("is_end", "at")
    )
    last_event = F.struct("at", "key", "event").alias("last")
    increments_df = events.withColumn(
        "so_far", F.struct(as_long(1).alias("rows"), last_event)
    )
    totals_df = with_asof_aggregate(
        bounds_df,
        increments_df,
        ["on"],
        "at",
        "so_far",
        aggregate_by_field(rows=F.sum, last=F.max),
        _BLOCK_US,
    )
    match_count = F.coalesce(
        F.sum((2 * F.col("is_end") - 1) * F.col("so_far.rows")), F.lit(0)
    )
    latest_match = F.when(match_count > 0, F.max_by("so_far.last.event", "is_end"))
    return totals_df.groupBy("key").agg(
        F.first("probe").alias("probe"),
        match_count.alias("matches"),
        latest_match.alias("latest"),
    )
