"""Checksums of published messages, used on replay to verify that the source data is unchanged.

A window's digest is the sum of its message digests. A sum is order-independent, so it supports map-side
aggregation, and unlike XOR it does not cancel out duplicate rows. It detects accidental changes
but is not tamper-proof.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_digest(message: Column) -> Column:
    """Return a 64-bit hash of a message's JSON. Nulls are omitted, so adding a null column does not change it."""
    return F.xxhash64(message)


def summable_digest() -> Column:
    """Cast ``row_digest`` to a decimal wide enough to sum without overflow."""
    return F.col("row_digest").cast("decimal(28,0)")
