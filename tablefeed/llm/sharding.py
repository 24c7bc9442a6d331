"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Under a uniform random permutation, the row counts sent from each input partition to each shard
follow a multivariate hypergeometric distribution. This matrix is sampled first, from the partition
sizes alone. Each partition then permutes its rows and routes them according to its matrix row, and
each shard permutes the rows it receives. This takes one full shuffle and only built-in functions.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.llm.frames import temp_column_name
from tablefeed.plans.staging import pin, get_shuffle_partitions

# Maximum cells in the matrix, which is broadcast. Input partitions are coalesced to stay within this limit.
MATRIX_CELLS = 2**21

# ``monotonically_increasing_id`` stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    is_scan: bool = False,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index in its shard. Shard sizes differ by at most one.

    All rows are kept, including nulls and duplicates, and existing columns with these names are replaced.
    With fewer rows than shards, the last shards are empty. The result is deterministic for a given
    partitioning and seed. The input is read several times and must be partitioned identically each
    time, so it is checkpointed unless ``is_scan`` marks it as a direct file scan.
    """
    if not 0 < shards <= MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MATRIX_CELLS}")
    spark = rows.sparkSession
    rows = rows if is_scan else pin(rows)
    if len(sizes := _count_partition_rows(rows)) * shards > MATRIX_CELLS:
        rows = rows.coalesce(MATRIX_CELLS // shards)
        sizes = _count_partition_rows(rows)
    routes = _build_routes(
        list(sizes),
        communication_matrix(np.array(list(sizes.values()), np.int64), shards, seed),
    )

    # Pack the input columns into a struct to avoid name collisions with the intermediate columns.
    payload_column = temp_column_name()
    routed_df = _route_to_shards(
        rows.select(F.struct("*").alias(payload_column), F.col(id_column).alias("id")),
        routes,
        seed,
    )
    # Split each shard into buckets by a second random key so it can be permuted across multiple tasks.
    num_buckets = -(-4 * get_shuffle_partitions(spark) // shards)
    routed_df = routed_df.withColumn(
        "key", F.xxhash64(F.lit(seed), "ticket")
    ).withColumn("piece", F.pmod("key", F.lit(num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    offsets_df = (
        routed_df.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", bucket_offset.alias("start"))
    )

    row_number = F.row_number().over(
        Window.partitionBy("task").orderBy("key", "ticket")
    )
    ranked_df = (
        routed_df.withColumn(
            "task", (F.col("shard") * num_buckets + F.col("piece")).cast("int")
        )
        .repartitionById(get_shuffle_partitions(spark), "task")
        .withColumn("place", row_number)
        .join(F.broadcast(offsets_df), ["shard", "piece"])
    )
    input_columns = [
        F.col(payload_column)[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.select(
        *input_columns, "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )


def communication_matrix(
    partition_sizes: np.ndarray, shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform random permutation."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(int(partition_sizes.sum()), shards)
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    remaining = partition_sizes.copy()
    for shard in range(shards):
        matrix[:, shard] = _sample_hypergeometric(
            rng, remaining, base_size + (shard < remainder)
        )
        remaining -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample. NumPy's sampler is limited to a population of one billion.

    Bernoulli sampling gives a uniform subset of roughly the requested size. An undersized subset is
    kept and extended from the remaining items; an oversized one becomes the population for the next draw.
    """
    sample = np.zeros_like(population)
    while sample_size:
        subset = rng.binomial(population, sample_size / population.sum())
        if subset.sum() > sample_size:
            population = subset
        else:
            sample = sample + subset
            population = population - subset
            sample_size = sample_size - int(subset.sum())
    return sample


def _count_partition_rows(rows: DataFrame) -> dict[int, int]:
    return dict(sorted(rows.groupBy(F.spark_partition_id()).count().collect()))


def _build_routes(partitions: list[int], matrix: np.ndarray) -> list[list[int]]:
    """Return ``[low, high, shard]`` for each non-zero cell, mapping a half-open range of row IDs to a shard."""
    range_ends = (
        np.array(partitions, np.int64)[:, None] << _POSITION_BITS
    ) + matrix.cumsum(axis=1)
    nonzero_cells = np.nonzero(matrix)
    return np.column_stack(
        [
            (range_ends - matrix)[nonzero_cells],
            range_ends[nonzero_cells],
            nonzero_cells[1],
        ]
    ).tolist()


def _route_to_shards(rows: DataFrame, routes: list[list[int]], seed: int) -> DataFrame:
    """Permute each partition, add consecutive row IDs (``ticket``), and assign shards with a range join."""
    permuted_df = rows.sortWithinPartitions(F.xxhash64(F.lit(~seed), "id"), "id")
    indexed_df = permuted_df.drop("id").withColumn(
        "ticket", F.monotonically_increasing_id()
    )
    in_range = F.col("ticket").between(F.col("low"), F.col("high") - 1)
    join_condition = (
        _extract_partition_id("ticket") == _extract_partition_id("low")
    ) & in_range
    partitioning_error = F.raise_error(
        F.lit("the input's partitions changed between two reads; do not set is_scan")
    )
    return (
        indexed_df.join(
            F.broadcast(_build_route_table(rows.sparkSession, routes)),
            join_condition,
            "left",
        )
        .withColumn("shard", F.coalesce("shard", partitioning_error))
        .drop("low", "high")
    )


def _extract_partition_id(row_id_column: str) -> Column:
    return F.shiftright(row_id_column, _POSITION_BITS)


def _build_route_table(spark: SparkSession, routes: list[list[int]]) -> DataFrame:
    route = F.explode(
        F.from_json(F.lit(json.dumps(routes)), "array<array<long>>")
    ).alias("route")
    fields = [
        F.col("route")[index].alias(name)
        for index, name in enumerate(("low", "high", "shard"))
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(route)
        .select(fields)
        .withColumn("shard", F.col("shard").cast("int"))
    )
