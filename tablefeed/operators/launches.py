"""Bulk validation of a job launch log, using the rules that :mod:`tablefeed.settings` applies to a single launch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed import settings
from tablefeed.functions.instants import (
    MICROS_PER_SECOND,
    as_long,
    floor_div,
    to_micros,
)
from tablefeed.operators.ledger import CONSUMER_KEY, coalesce_offset
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.running import with_asof_aggregate

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def validate_launches(launches: DataFrame) -> DataFrame:
    """Add each launch's first invalid option as ``bad_option`` or, if all are valid, its effective settings as ``in_force``."""
    launched_ms = floor_div(to_micros(F.col("launched_at")), 1000)
    parsed_options = {
        "rows_per_chunk": _parse_or_default(
            "num_partitions", _parse_number, settings.DEFAULT_ROWS_PER_CHUNK
        ),
        **_parse_durations(),
        "start_ms": _parse_or_default("start_time", _parse_number, launched_ms),
    }
    checks = {
        "table_name": _is_full_match(F.col("table_name"), settings.IDENTIFIER_PATTERN),
        "time_column": _is_full_match(
            F.col("time_column"), settings.IDENTIFIER_PATTERN
        ),
        "group_name": _is_full_match(_group_or_default(), settings.GROUP_NAME_PATTERN),
        "num_partitions": F.col("rows_per_chunk") > 0,
        "window_size": F.col("size_s") > 0,
        "window_jump": F.col("jump_s") > 0,
        "window_delay": F.col("delay_s").isNotNull(),
        "start_time": F.col("start_ms").isNotNull(),
    }
    bad_option = F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), option)
            for option, is_valid in checks.items()
        )
    )
    effective_settings = F.when(
        F.col("bad_option").isNull(),
        F.struct(_group_or_default().alias("group_name"), *parsed_options),
    )
    validated = launches.withColumns(parsed_options).withColumn(
        "bad_option", bad_option
    )
    return validated.withColumn("in_force", effective_settings).drop(*parsed_options)


def check_restarts(
    launches: DataFrame, consumers: DataFrame, puts: DataFrame
) -> DataFrame:
    """Compare each launch of an existing consumer with its saved settings and position.

    A changed window size or jump is marked 'refused', because it would invalidate the saved window IDs.
    If a ledger record exists at launch time, the launch ignores its start time and resumes from ``saved_offset``.
    """
    parsed_launches = launches.select(
        "launch_id",
        "table_name",
        _group_or_default().alias("group_name"),
        to_micros(F.col("launched_at")).alias("_at"),
        *(value.alias(f"new_{name}") for name, value in _parse_durations().items()),
    )
    restarts = lookup_join(
        parsed_launches,
        consumers.select(*CONSUMER_KEY, "size_s", "jump_s", "delay_s"),
        CONSUMER_KEY,
        "launch_id",
    )
    ledger_writes = puts.select(
        *CONSUMER_KEY, to_micros(F.col("written_at")).alias("_at"), "end_offset"
    )
    new_size, new_jump, new_delay = (
        F.col(f"new_{name}") for name in ("size_s", "jump_s", "delay_s")
    )
    status = (
        F.when(new_size.isNull() | new_jump.isNull() | new_delay.isNull(), "unreadable")
        .when((new_size != F.col("size_s")) | (new_jump != F.col("jump_s")), "refused")
        .when(new_delay != F.col("delay_s"), "delay_changed")
        .otherwise("ok")
    )
    return with_asof_aggregate(
        restarts,
        ledger_writes,
        CONSUMER_KEY,
        "_at",
        "end_offset",
        F.max,
        _MICROS_PER_HOUR,
    ).select(
        "launch_id",
        status.alias("verdict"),
        F.col("end_offset").isNotNull().alias("start_ignored"),
        coalesce_offset("end_offset").alias("saved_offset"),
    )


def _group_or_default() -> Column:
    return F.coalesce("group_name", F.lit(settings.DEFAULT_GROUP))


def _parse_durations() -> dict[str, Column]:
    return {
        "size_s": _parse_or_default(
            "window_size", _parse_duration_seconds, settings.DEFAULT_SIZE_S
        ),
        "jump_s": _parse_or_default(
            "window_jump", _parse_duration_seconds, settings.DEFAULT_JUMP_S
        ),
        "delay_s": _parse_or_default(
            "window_delay", _parse_duration_seconds, settings.DEFAULT_DELAY_S
        ),
    }


def _parse_or_default(
    option: str, parse: Callable[[Column], Column], default: Column | int
) -> Column:
    """Parse an option, returning the default if it is missing and null if it is malformed."""
    return F.when(F.col(option).isNull(), as_long(default)).otherwise(
        parse(F.col(option))
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(_anchor_pattern(pattern))


def _parse_number(text: Column) -> Column:
    return F.when(_is_full_match(text, settings.NUMBER_PATTERN), text.try_cast("long"))


def _parse_duration_seconds(text: Column) -> Column:
    count, unit = (
        F.regexp_extract(text, _anchor_pattern(settings.DURATION_PATTERN), group)
        for group in (1, 2)
    )
    unit_seconds = F.create_map(
        *(F.lit(part) for entry in settings.UNIT_SECONDS.items() for part in entry)
    )
    return count.try_cast("long") * F.try_element_at(unit_seconds, F.lower(unit))
