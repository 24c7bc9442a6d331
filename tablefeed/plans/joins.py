"""Skew-tolerant joins, and range joins that Spark can run as equi-joins.

Spark does not know an aggregate's size until it has started to shuffle the other side, which here
may be a whole source table. The smaller side is therefore materialized and measured first. If it
fits the session's broadcast threshold it is broadcast. Otherwise both sides are shuffled, and each
skewed key is salted in proportion to its row count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablefeed.plans.numbering import get_literal_at
from tablefeed.plans.staging import checkpoint_with_totals, get_shuffle_partitions

# Keys with at most this many rows are not worth salting, regardless of the total row count.
SMALL_KEY_THRESHOLD = 64
# With more buckets, fewer non-skewed keys share a bucket with a skewed key and get salted unnecessarily.
_BUCKETS_PER_SHARE = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, such as consumer settings.

    Falls back to :func:`salted_join` if the lookup table is too large to broadcast.
    """
    lookup, can_broadcast = measured(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how, sizes)


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the skewed keys of ``rows`` to keep tasks roughly balanced.

    Rows are counted in a bounded number of join key hash buckets. Skewed buckets are salted by hashing
    ``spread_by``, a column that varies within a key, and only their rows in ``right`` are replicated.
    Counting takes an extra pass over the key columns, unless ``sizes`` provides each key's ``count``.
    ``how`` must not be a right or full join.
    """
    num_splits = 2 * get_shuffle_partitions(rows.sparkSession)
    num_buckets = _BUCKETS_PER_SHARE * num_splits
    bucket = F.pmod(
        F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in on)),
        F.lit(num_buckets),
    )
    sizes = rows.select(*on, F.lit(1).alias("count")) if sizes is None else sizes
    bucket_counts = dict(sizes.groupBy(bucket).agg(F.sum("count")).collect())
    skew_threshold = max(sum(bucket_counts.values()) // num_splits, SMALL_KEY_THRESHOLD)
    if max(bucket_counts.values(), default=0) <= skew_threshold:
        return rows.join(right.hint("merge"), list(on), how)
    num_salts = get_literal_at(
        [-(-bucket_counts.get(i, 1) // skew_threshold) for i in range(num_buckets)],
        bucket,
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: Column,
    low: Column,
    high: Column,
    spread_by: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``low <= at <= high``.

    Each interval is assigned to one or two bins whose width is the power of four nearest to four times
    its length. A point probes one bin per width used by its key, so minute-long and year-long intervals
    can be mixed without a row explosion. Points outside a key's overall range are filtered out before
    the second join, whose skewed bins are salted by ``spread_by``. If there are too many keys to
    broadcast and all use the same width, the points are shuffled only for the second join.
    """
    length = F.col("_high").cast("double") - F.col("_low") + 1
    bins, can_broadcast_bins = measured(
        intervals.withColumns({"_low": low, "_high": high})
        .where(F.col("_low") <= F.col("_high"))
        .withColumn(
            "_bits", F.least(2 * F.round(F.log(4.0, length)) + 2, F.lit(62)).cast("int")
        )
        .withColumn(
            "_bin",
            F.explode(F.sequence(_get_bin_index("_low"), _get_bin_index("_high"))),
        )
    )
    bounds = F.min("_low").alias("_from"), F.max("_high").alias("_to")
    widths, can_broadcast_widths = measured(bins.groupBy(*on, "_bits").agg(*bounds))
    points = points.withColumn("_at", at)
    if can_broadcast_widths:
        probes = points.join(F.broadcast(widths), list(on))
    elif (
        len(
            distinct_widths := widths.groupBy("_bits")
            .agg(F.min("_from"), F.max("_to"))
            .collect()
        )
        == 1
    ):
        probes = points.withColumns(
            dict(zip(("_bits", "_from", "_to"), map(F.lit, distinct_widths[0])))
        )
    else:
        probes = salted_join(points, widths, on, spread_by)
    probes = probes.where(
        F.col("_at").between(F.col("_from"), F.col("_to"))
    ).withColumn("_bin", _get_bin_index("_at"))
    join_key = [*on, "_bits", "_bin"]
    pairs = (
        probes.join(F.broadcast(bins), join_key)
        if can_broadcast_bins
        else salted_join(probes, bins, join_key, spread_by)
    )
    return pairs.where(F.col("_at").between(F.col("_low"), F.col("_high"))).drop(
        "_at", "_low", "_high", "_from", "_to", "_bits", "_bin"
    )


def measured(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and return the result and whether it is small enough to broadcast."""
    checkpointed, totals = checkpoint_with_totals(
        rows, bytes=F.sum(sum(map(_estimate_bytes, rows.schema), F.lit(8)))
    )
    return checkpointed, totals["bytes"] <= _get_broadcast_threshold(rows.sparkSession)


def _estimate_bytes(field: StructField) -> Column:
    """Estimate a value's size in bytes. Nested values count as twice their JSON length."""
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return 8 + 2 * F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)).cast(
            "long"
        )
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    return F.lit(8)


def _get_bin_index(column: str) -> Column:
    return F.call_function("shiftright", F.col(column), F.col("_bits"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, parsed from a setting such as ``10MB`` or ``-1``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.search(r"(-?\d+)([kmgt]?)", setting.lower()).groups()
    return int(size) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
