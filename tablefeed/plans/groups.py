"""Deduplicate rows by key and explode rows over integer ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.json_rows import named
from tablefeed.plans.staging import get_shuffle_partitions

_NUMBERS_PER_CHUNK = 4096


def get_top_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using map-side partial aggregation."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    agg_exprs = [
        F.max_by(named(column), sort_key).alias(column)
        for column in rows.columns
        if column not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(*map(named, rows.columns))


def explode_range(
    rows: DataFrame, key: Sequence[str], count: Column, name: str
) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0. Long ranges are split across partitions."""
    # Set the partition count explicitly, since the shuffled chunks are tiny compared to their exploded output.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    chunk_end = F.least(F.col("_first") + _NUMBERS_PER_CHUNK, F.col("_count")) - 1
    return (
        rows.withColumn("_count", count.cast("long"))
        .where(F.col("_count") > 0)
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(0), F.col("_count") - 1, F.lit(_NUMBERS_PER_CHUNK))
            ),
        )
        .repartition(num_partitions, *key, "_first")
        .withColumn(name, F.explode(F.sequence("_first", chunk_end)))
        .drop("_count", "_first")
    )
