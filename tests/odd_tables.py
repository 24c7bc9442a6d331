"""Small synthetic versions of the carrier tables, covering every edge case their data contracts allow.

Values are sampled from short lists so that ties, shared boundaries, duplicates and overlaps are common.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tablefeed.jobs.carrier import WEEK_START_MS
from tablefeed.operators.cells import QUALIFIERS

WEEK_START = datetime(2019, 4, 18)
HOUR_MS = 3600 * 1000
TIMESTAMP_TYPE = pa.timestamp("us")
TEXTS = [
    None,
    "",
    " sorted ",
    "Sorted",
    "sorted",
    'a"b\\c',
    "line\nbreak\ttab",
    "é",
    "é",
    "\U0001f4e6",
    "￮",
]

# Fields: table, group, topic, start (ms after WEEK_START), and window size, jump and delay (seconds).
CONSUMERS = [
    ("hub", "live", "main", 0, 3600, 3600, 300),
    ("hub", "Live", "audit", 555, 7200, 3600, 0),
    ("hub", "live ", "spot", 900_000, 900, 3600, 60),
    ("hub", "GroupName", "main", -HOUR_MS - 1, 5400, 3600, 300),
    ("hub", "never ran", "main", 160 * HOUR_MS, 60, 60, -120),
    ("hub", "not yet", "main", 900 * HOUR_MS, 60, 60, 300),
    ("hub", "no size", "main", 0, 0, 3600, 300),
    ("hub", "no jump", "main", 0, 3600, 0, 300),
    ("hub", "backwards", "main", 0, -60, -60, 300),
    ("hub", "longest", "spot", -WEEK_START_MS - 1500, 2**31 - 1, 2**31 - 1, 2**31 - 1),
    ("Hub", "live", "main", 0, 86400, 86400, 300),
    ("north", "live", "main", 999, 3600, 3600, 3600),
    ("north", "a|b", "audit", 0, 3600, 7200, 300),
    ("empty", "live", "main", 0, 21600, 21600, 300),
]
# Deleted consumers with orphaned state are listed last.
CONSUMERS_WITH_STATE = [
    *CONSUMERS[:4],
    CONSUMERS[6],
    *CONSUMERS[10:],
    ("hub", "retired", "main", 0, 3600, 3600, 300),
]

# Synthetic payloads that are deliberately malformed or do not match the expected schema.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "{}",
    '[{"scan_id":1}]',
    '{"scan_id":1',
    '{"scan_id":1,}',
    '{"scan_id":1} trailing',
    '{"scan_id":1},{"scan_id":2}',
    '{"scan_id":1}]',
    "{'scan_id':1}",
    '{"scan_id":01}',
    '{"scan_id":1,"weight_kg":NaN}',
    '{"scan_id":"1"}',
    '{"scan_id":1.0}',
    '{"scan_id":1e2}',
    '{"scan_id":null}',
    '{"Scan_Id":1}',
    '{"scan_id":9223372036854775808}',
    '{"scan_id":-9223372036854775808,"table_name":"hub"}',
    ' \n{"scan\\u005fid":2,"lane_no":[1,{"a":2}],"tags":{},"on":true,"":null} ',
    '{"scan_id":3,"parcel_id":"7","status":5,"table_name":["hub"]}',
    '{"scan_id":4,"weight_kg":1.0005,"parcel_id":null}',
    '{"scan_id":5,"weight_kg":999999.9995}',
    '{"scan_id":6,"weight_kg":"1.5"}',
    '{"scan_id":7,"weight_kg":-2.5E-3}',
    '{"scan_id":8,"parcel_id":1,"table_name":"hub","scanned_at":"2019-02-29 00:00:00"}',
    '{"scan_id":9,"parcel_id":1,"table_name":"hub","scanned_at":"2019-04-18 24:00:00"}',
    '{"scan_id":10,"parcel_id":1,"table_name":"hub","scanned_at":"2019-04-18T07:00:30"}',
    '{"scan_id":11,"parcel_id":1,"table_name":"hub","scanned_at":"2019-04-18 07:00:30.1234567"}',
    '{"scan_id":12,"parcel_id":1,"table_name":"hub","scanned_at":"2019-04-18 07:00:60"}',
    '{"scan_id":13,"parcel_id":1,"table_name":"hub","scanned_at":"2019-03-10 02:30:00"}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write each table as Parquet, in random row order with small row groups, and return the directory."""
    rng = Random(seed)
    scans = list(_generate_scans(rng))
    puts = list(_generate_puts(rng, scans))
    tables = {
        "parcel_scans": scans,
        "freight_invoices": list(_generate_invoices(rng)),
        "gate_readings": _with_duplicates(rng, _generate_readings(rng)),
        "events": _with_duplicates(rng, _generate_events(rng)),
        "orders": list(_generate_orders(rng)),
        "feed_consumers": list(_generate_consumers()),
        "feed_launches": list(_generate_launches(rng)),
        "ledger_puts": puts,
        "ledger_cells": _with_duplicates(rng, _generate_cells(rng, puts[:60])),
        "batch_ranges": _with_duplicates(rng, _generate_batches(rng)),
        "offset_commits": _with_duplicates(rng, _commits(rng)),
        "held_rows": list(_generate_buffered_messages(rng, scans)),
        "topic_records": list(_generate_topic_records(rng, scans)),
        "lineitem": _with_duplicates(Random(seed), _generate_line_items(Random(seed))),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        arrow_table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            (field.name, _COLUMN_TYPES.get(field.name, field.type))
            for field in arrow_table.schema
        )
        pq.write_table(
            arrow_table.cast(schema), output_dir / f"{name}.parquet", row_group_size=100
        )
    return str(output_dir)


_COLUMN_TYPES = {
    "weight_kg": pa.decimal128(9, 3),
    "amount": pa.decimal128(18, 4),
    "volume_m3": pa.float32(),
    "msg_key": pa.binary(),
    "l_linenumber": pa.int32(),
    **dict.fromkeys(
        ["pieces", "axle_kg", "size_s", "jump_s", "delay_s", "topic_partition"],
        pa.int32(),
    ),
}


def _time(
    rng: Random, start: datetime = WEEK_START, hours: int = 170
) -> datetime | None:
    """Return a random timestamp, usually on or near a window boundary.

    About a third of the timestamps share one value, and some are null or years out of range.
    """
    if rng.random() < 0.33:
        return start + timedelta(hours=75)
    if rng.random() < 0.08:
        return rng.choice(
            [
                None,
                datetime(1969, 12, 31, 23, 59, 59, 500000),
                datetime(2038, 1, 19, 3, 14, 8),
            ]
        )
    hour = rng.choice([rng.randint(-2, 8), rng.randint(-2, hours)])
    jitter_us = rng.choice(
        [0, 0, 0, 1, -1, 555_000, 999_999, 10**6, 60 * 10**6, 900 * 10**6, 1800 * 10**6]
    )
    return start + timedelta(hours=hour, microseconds=jitter_us)


def _add_random_delay(rng: Random, timestamp: datetime | None) -> datetime:
    seconds = rng.choice(
        [-5, 0, 0.000001, 2, 60, 300, 360, 360.000001, 4000, 4500, 200_000]
    )
    return (timestamp or WEEK_START) + timedelta(seconds=seconds)


def _with_duplicates(rng: Random, rows: Iterator[dict]) -> list[dict]:
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]


def _generate_scans(rng: Random) -> Iterator[dict]:
    for scan_id in [*range(-3, 400), 2**63 - 1]:
        scanned_at = _time(rng)
        yield {
            "scan_id": scan_id,
            "table_name": rng.choice(
                ["hub", "hub", "hub", "Hub", "north", "unwatched"]
            ),
            "scanned_at": scanned_at,
            "inserted_at": _add_random_delay(rng, scanned_at),
            "parcel_id": rng.choice([None, 1, 1, 2, rng.randrange(50)]),
            "status": rng.choice(TEXTS),
            "weight_kg": rng.choice(
                [None, Decimal("0.000"), Decimal("-1.500"), Decimal("999999.999")]
            ),
            "note": rng.choice([*TEXTS, "long " * 5000]),
        }


def _generate_invoices(rng: Random) -> Iterator[dict]:
    floats = [None, 0.0, 0.1, -2.5, 1e7, float("nan"), float("inf"), float("-inf")]
    for invoice_id in range(150):
        yield {
            "invoice_id": invoice_id,
            "modified_at": _time(rng),
            "invoice_date": rng.choice(
                [None, date(1969, 12, 31), date(2019, 4, 18), date(9999, 12, 31)]
            ),
            "parcel_id": rng.choice([None, -(2**63), 5]),
            "payer": rng.choice(TEXTS),
            "amount": rng.choice(
                [None, Decimal("0.0001"), Decimal("-99999999999999.9999")]
            ),
            "fx_rate": rng.choice(floats),
            "volume_m3": rng.choice(floats),
            "pieces": rng.choice([None, 0, 2**31 - 1]),
            "paid": rng.choice([None, True, False]),
            "seal": rng.choice([None, b"", b"\x00\xff", bytes(range(200))]),
            "extras": rng.choice([None, '{"k": 69}', "[", "null"]),
            "memo": rng.choice(TEXTS),
        }


def _generate_readings(rng: Random) -> Iterator[dict]:
    for _ in range(200):
        yield {
            "gate_id": rng.choice([1, 1, 2]),
            "read_at": _time(rng),
            "vehicle_tag": rng.choice(TEXTS),
            "direction": rng.choice([None, "in", "IN"]),
            "axle_kg": rng.choice([None, -1, 900]),
        }


def _generate_events(rng: Random) -> Iterator[dict]:
    for _ in range(100):
        yield {
            "event_id": rng.randrange(30),
            "ts": _time(rng, datetime(2024, 1, 1), hours=725),
            "user_id": rng.choice([None, 1, 2]),
            "event_type": rng.choice([None, "view"]),
            "value": rng.choice([None, 0.5, 12.25]),
            "props": rng.choice([None, '{"k": 1}']),
        }


def _generate_orders(rng: Random) -> Iterator[dict]:
    order_dates = [
        datetime(1994, 12, 31),
        datetime(1995, 1, 1),
        datetime(1998, 4, 5, 2, 30),
        datetime(2001, 8, 3),
    ]
    for order_key in range(40):
        yield {
            "o_orderkey": order_key,
            "o_custkey": rng.choice([None, 1]),
            "o_orderstatus": rng.choice([None, "F"]),
            "o_totalprice": rng.choice([None, 10.25]),
            "o_orderdate": rng.choice(
                [None, *order_dates, datetime(2001, 8, 2), datetime(2001, 8, 4)]
            ),
            "o_orderpriority": rng.choice([None, "1-URGENT"]),
        }


def _generate_line_items(rng: Random) -> Iterator[dict]:
    """Yield line items shipped on, or within a microsecond of, the bounds of an order's 120-day window."""
    order_dates = [
        datetime(1995, 1, 1),
        datetime(1998, 4, 5, 2, 30),
        datetime(2001, 8, 3),
    ]
    ship_delays = [
        timedelta(days, microseconds=jitter_us)
        for days in (0, 120)
        for jitter_us in (0, 0, 1, -1)
    ]
    for index in range(400):
        yield {
            "l_orderkey": rng.randrange(42),
            "l_partkey": rng.choice([None, 7]),
            "l_linenumber": rng.choice([None, index % 3]),
            "l_shipdate": (
                rng.choice(order_dates) + rng.choice(ship_delays)
                if index % 20
                else None
            ),
        }


def _generate_consumers() -> Iterator[dict]:
    columns = [
        "table_name",
        "group_name",
        "topic",
        "start_ms",
        "size_s",
        "jump_s",
        "delay_s",
    ]
    for table, group, topic, start_ms, *durations in CONSUMERS:
        yield dict(
            zip(columns, [table, group, topic, WEEK_START_MS + start_ms, *durations])
        )


def _generate_launches(rng: Random) -> Iterator[dict]:
    # Synthetic edge cases, including unsafe identifiers and malformed numbers.
    identifiers = [None, "", "1st", "hub; DROP TABLE hub", "hub\n", "hüb"]
    numbers = ["", "0", "-1", " 5", "5\n", "1.5", "٣", "9" * 15, "9" * 16, "007"]
    durations = [
        "0 seconds",
        "1 day",
        "1  hour",
        "1hour",
        "1 hour\n",
        "\t1 hour",
        "1 ſecond",
        "9" * 15 + " hours",
    ]

    def sample_option(valid_values: list, edge_cases: list) -> str | None:
        return rng.choice(edge_cases if rng.random() < 0.12 else valid_values)

    for launch_id in range(400):
        yield {
            "launch_id": launch_id,
            "launched_at": _add_random_delay(rng, _time(rng)),
            "table_name": sample_option(["hub", "hub", "Hub", "north"], identifiers),
            "group_name": sample_option([None, "live", "Live", "live "], ["", "a|b"]),
            "time_column": sample_option(["scanned_at", "_t1"], identifiers),
            "index_column": rng.choice(identifiers),
            "num_partitions": sample_option([None, "100"], numbers),
            "window_size": sample_option(
                [None, "1 hour", " 60 MINUTES ", "3600 Seconds"], durations
            ),
            "window_jump": sample_option(
                [None, "1 hour", "1 hours", "60 minute"], durations
            ),
            "window_delay": sample_option([None, "5 minutes", "0 second"], durations),
            "start_time": sample_option([None, "1555555555555"], numbers),
        }


def _ms_to_datetime(timestamp_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=timestamp_ms)


def _generate_puts(rng: Random, scans: list[dict]) -> Iterator[dict]:
    """Yield valid ledger puts with injected faults: missing, rewritten, shifted, reversed and oversized windows."""
    put_ids = iter(rng.sample(range(10_000), 10_000))
    for table, group, _, start_ms, size_s, jump_s, delay_s in CONSUMERS_WITH_STATE:
        scan_times = [
            scan["scanned_at"]
            for scan in scans
            if scan["table_name"] == table and scan["scanned_at"]
        ]
        offset = -1
        for window_start_ms in range(
            WEEK_START_MS + start_ms, WEEK_START_MS + 110 * HOUR_MS, 1000 * jump_s
        ):
            window_end_ms = window_start_ms + 1000 * size_s
            lower, upper = (
                _ms_to_datetime(bound // 1000 * 1000)
                for bound in (window_start_ms, window_end_ms)
            )
            valid_put = {
                "window_start_ms": window_start_ms,
                "window_end_ms": window_end_ms,
                "start_offset": offset,
            }
            offset += sum(lower <= scan_time <= upper for scan_time in scan_times)
            valid_put["end_offset"] = offset
            faults = [
                [],
                [valid_put, valid_put],
                [valid_put, {**valid_put, "end_offset": offset + 2}],
                [
                    valid_put,
                    {
                        **valid_put,
                        "window_start_ms": window_start_ms + 1,
                        "start_offset": max(offset - 9, -1),
                    },
                ],
                [{**valid_put, "window_end_ms": window_end_ms + 10**11}],
                [
                    {
                        **valid_put,
                        "window_end_ms": window_start_ms - 5000,
                        "end_offset": valid_put["start_offset"] - 1,
                    }
                ],
            ]
            for put in rng.choice(faults) if rng.random() < 0.1 else [valid_put]:
                yield {
                    "put_id": next(put_ids),
                    "table_name": table,
                    "group_name": group,
                    **put,
                    **{
                        name: rng.randint(-1, 9)
                        for name in ("batch_start_offset", "batch_end_offset")
                    },
                    "committed_offset": rng.randint(-1, 9),
                    "written_at": _add_random_delay(
                        rng, _ms_to_datetime(window_end_ms + 1000 * delay_s)
                    ),
                }


def _generate_cells(rng: Random, puts: list[dict]) -> Iterator[dict]:
    for version_ms, put in zip(
        [-1, 2**62, *range(WEEK_START_MS, WEEK_START_MS + len(puts))], puts
    ):
        padded = str(put["end_offset"]).rjust(20, "0")
        row_keys = [f"hub|live|{padded}"] * 8 + [
            f"hub||{padded}",
            f"hub|a|b|{padded}",
            "hub|live|7",
            "",
            "hub|live|",
        ]
        row_key = rng.choice(row_keys)
        for column, qualifier in [*QUALIFIERS.items(), ("put_id", "STARTWINDOW")]:
            override = (
                rng.choice([None, "", " 1", "1\n", "+1", "-0", "1e3", "9" * 19])
                if rng.random() < 0.05
                else 0
            )
            if rng.random() > 0.02:
                value = str(put[column]) if override == 0 else override
                yield {
                    "row_key": row_key,
                    "qualifier": qualifier,
                    "version_ms": version_ms,
                    "cell_value": value,
                }


def _generate_batches(rng: Random) -> Iterator[dict]:
    for table, group, *_ in CONSUMERS_WITH_STATE[1:]:
        end = None
        for batch_no in sorted(rng.sample(range(-2, 9000), 8)):
            start = rng.choice([end, end, end, None])
            end = (end or 0) + rng.choice([-3, 0, 1, 4, 20, 45])
            consumer = {"table_name": table, "group_name": group}
            yield {
                **consumer,
                "batch_no": batch_no,
                "start_offset": start,
                "end_offset": end,
                "planned_at": WEEK_START,
            }


def _commits(rng: Random) -> Iterator[dict]:
    for table, group, *_ in [
        *CONSUMERS_WITH_STATE[:2],
        *CONSUMERS_WITH_STATE[3:],
        CONSUMERS[4],
    ]:
        offset = -3
        for commit_seq in sorted(rng.sample(range(-5000, 20_000), 12)):
            offset += rng.choice([-2, 0, 1, 3, 12])
            commit = {"commit_seq": commit_seq, "committed_offset": offset}
            yield {
                "table_name": table,
                "group_name": group,
                **commit,
                "committed_at": _add_random_delay(rng, _time(rng)),
            }


def _build_payload(scan: dict) -> str:
    fields = {name: value for name, value in scan.items() if value is not None}
    return json.dumps(
        fields,
        default=lambda value: (
            float(value) if isinstance(value, Decimal) else str(value)
        ),
    )


def _generate_buffered_messages(rng: Random, scans: list[dict]) -> Iterator[dict]:
    for table, group, *_ in [*CONSUMERS_WITH_STATE[:-2], CONSUMERS[5]]:
        for row_offset in [*rng.sample(range(-2, 120), 70), 2**40]:
            payload = (
                rng.choice(MALFORMED_PAYLOADS[1:])
                if rng.random() < 0.1
                else _build_payload(rng.choice(scans))
            )
            yield {
                "table_name": table,
                "group_name": group,
                "row_offset": row_offset,
                "payload": payload,
            }


def _generate_topic_records(rng: Random, scans: list[dict]) -> Iterator[dict]:
    overrides = [
        {},
        {},
        {},
        {},
        {"status": "edited"},
        {"status": None},
        {"weight_kg": 2.5},
        {"scan_id": 4040},
    ]
    published = [
        {**scan, **rng.choice(overrides)}
        for scan in scans
        for _ in range(rng.choice([0, 1, 1, 2, 4]))
    ]
    messages = [(_build_payload(scan), scan["scanned_at"]) for scan in published] + [
        (text, None) for text in MALFORMED_PAYLOADS
    ]
    for topic_offset, (payload, event_time) in zip(count(-40, 37), messages):
        yield {
            "topic": rng.choice(["main", "main", "main", "audit", "spot", "Main"]),
            "topic_partition": rng.choice([0, 0, 1]),
            "topic_offset": topic_offset,
            "appended_at": _add_random_delay(rng, event_time),
            "msg_key": None,
            "payload": payload,
        }
