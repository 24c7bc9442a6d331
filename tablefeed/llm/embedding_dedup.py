"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

A vector's *sketch* is the sign bits of its dot products with 256 random hyperplanes, and each LSH table
buckets it by a subset of those bits. Only sketches are replicated to every table. Within a bucket, pairs
are filtered by Hamming distance and counted only in the first table where they collide. Full vectors are
joined in only for the tables where they have a candidate pair, and are then compared exactly.

Both steps process tiles of bounded size, and pairs are never materialized as rows. A tile returns only
the candidate vectors, or each vector's link count and a spanning forest of the links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.components import connected_components, to_star_edges
from tablefeed.llm.frames import Batches, make_arrow_udf, map_batches, materialize
from tablefeed.llm.ragged import RaggedArray, numbers
from tablefeed.llm.vectors import vector_digest, matrix, select_usable_vectors
from tablefeed.plans.joins import lookup_join
from tablefeed.plans.numbering import get_literal_at
from tablefeed.plans.staging import pin, checkpoint_with_totals, get_shuffle_partitions

SKETCH_BITS = 256
# The hash width is chosen so that a bucket of the largest group holds about this many unrelated vectors.
BUCKET_VECTORS = 128
# Larger buckets are split into chunks of about this many vectors, and each tile compares two chunks.
PIECE_VECTORS = 256
# A vector is replicated to one tile per chunk of its bucket. Beyond this many chunks, chunk size grows up to 4x.
SMALL_BUCKET_CHUNKS = 16

_FEWEST_BITS, _MOST_BITS = 4, 30
_SKETCH_COLUMNS = [f"signs_{word}" for word in range(SKETCH_BITS // 64)]
_BUCKET_KEYS = ["group_id", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float,
    group_column: str | None = None,
    miss_rate: float = 1e-6,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for the smallest id
    in each component).

    Vectors with the same length and ``group_column`` value are linked if their cosine similarity is at least
    ``threshold``. There are no false positives, and a pair exactly at the threshold is missed with probability
    ``miss_rate``. Rows with a null group, or a vector that is null, zero or has a null or non-finite element, are
    never linked. For duplicate ids the smallest valid vector is used, and rows with a null id are dropped.
    Other columns are ignored, and empty input yields no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    label = F.lit(0) if group_column is None else F.col(group_column)
    vectors = select_usable_vectors(
        rows.where(label.isNotNull()), id_column, vector_column, label.alias("label")
    )
    digest = vector_digest(F.col("vector"))
    group_key = F.struct("label", F.size("vector").alias("length"))
    vectors = materialize(
        vectors.select(
            "vec_id", "vector", group_key.alias("group"), digest.alias("digest")
        ),
        "vectors",
    )

    # Collapse exact duplicates so they are hashed only once, keeping their count as a weight.
    unique_vectors = vectors.groupBy("group", "digest").agg(
        F.min("vec_id").alias("original"),
        F.count("*").alias("weight"),
        F.any_value("vector").alias("vector"),
    )
    unique_vectors = materialize(unique_vectors, "originals")
    groups = unique_vectors.groupBy("group").agg(
        F.min("original").alias("group_id"), F.count("*").alias("size")
    )
    groups, totals = checkpoint_with_totals(groups, largest=F.max("size"))
    lsh_tables = _LshTables.of(max(totals["largest"], 1), threshold, miss_rate, seed)
    entries = _assign_buckets(
        lookup_join(unique_vectors, groups, ["group"], "original"), lsh_tables
    )
    candidates = pin(
        _map_tiles(entries, lsh_tables.screen, entries.schema.toDDL()).distinct()
    )
    payloads = unique_vectors.select("original", "weight", "vector")
    matches = pin(
        _map_tiles(
            candidates,
            lsh_tables.compare,
            "original long, links long, parent long",
            payloads,
        )
    )

    link_counts = matches.groupBy("original").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.where(F.col("parent").isNotNull()).select("original", "parent")
    )
    duplicate_stats = (
        unique_vectors.join(link_counts, "original", "left")
        .join(components.withColumnRenamed("node", "original"), "original", "left")
        .select(
            "group",
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component_id", "original").alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
    duplicates = lookup_join(
        vectors.drop("vector"), duplicate_stats, ["group", "digest"], "vec_id"
    )
    ids = rows.select(F.col(id_column).cast("long").alias("vec_id")).dropna().distinct()
    component_id = F.coalesce("component_id", "vec_id")
    return ids.join(duplicates, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash for a group of this size, and the table count needed for half of ``miss_rate``.

    All tables sample the same sketch, so they are only conditionally independent given the Hamming distance.
    """
    num_bits = min(
        max(math.ceil(math.log2(num_vectors / BUCKET_VECTORS)), _FEWEST_BITS),
        _MOST_BITS,
    )
    matching_bit_counts = range(SKETCH_BITS, -1, -1)
    miss_probs = np.array(
        [
            1 - math.comb(n, num_bits) / math.comb(SKETCH_BITS, num_bits)
            for n in matching_bit_counts
        ]
    )
    distance_pmf = _hamming_distance_pmf(threshold)
    return num_bits, next(
        num_tables
        for num_tables in count(1)
        if distance_pmf @ (miss_probs**num_tables * (miss_probs < 1)) <= miss_rate / 2
    )


def _hamming_distance_pmf(cosine: float) -> np.ndarray:
    """Return the distribution of the sketch Hamming distance for two vectors with the given cosine similarity."""
    flip_prob = math.acos(cosine) / math.pi
    num_bits = SKETCH_BITS
    return np.array(
        [
            math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
            for n in range(num_bits + 1)
        ]
    )


class _Tile(NamedTuple):
    """Two chunks of a bucket (possibly the same one), given as row slices of a batch."""

    table: int
    left: slice
    right: slice

    def pairs(self, match_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch row indices of each pair selected by a left-by-right boolean matrix."""
        first, second = np.nonzero(match_mask)
        first = first + self.left.start
        second = second + self.right.start
        return first[first < second], second[first < second]


class _LshTables(NamedTuple):
    """LSH configuration: each table's bit mask and the maximum Hamming distance of a candidate pair."""

    masks: np.ndarray
    most_apart: int
    threshold: float
    seed: int

    @classmethod
    def of(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> _LshTables:
        num_bits, num_tables = choose_lsh_params(num_vectors, threshold, miss_rate)
        sampled_bits = np.random.default_rng(seed).permuted(
            np.tile(np.arange(SKETCH_BITS) < num_bits, (num_tables, 1)), axis=1
        )
        tail_probs = np.cumsum(_hamming_distance_pmf(threshold)[::-1])[::-1]
        return cls(
            _pack_sign_bits(sampled_bits),
            int((tail_probs > miss_rate / 2).sum()) - 1,
            threshold,
            seed,
        )

    def screen(self, batch: pa.RecordBatch, tiles: list[_Tile]) -> pa.RecordBatch:
        """Return the entries in a pair that is within the Hamming limit and first collides in the tile's table."""
        sketches = _extract_sketches(batch)
        is_candidate = np.zeros(len(batch), bool)
        for tile in tiles:
            word_distances = (
                np.bitwise_count(word[tile.left, None] ^ word[tile.right])
                for word in sketches
            )
            pairs = tile.pairs(sum(word_distances, np.uint16(0)) <= self.most_apart)
            is_candidate[
                np.concatenate(self._first_met(sketches, tile.table, *pairs))
            ] = True
        return batch.select(
            ["original", "group_id", *_SKETCH_COLUMNS, "table", "bucket"]
        ).filter(is_candidate)

    def compare(self, batch: pa.RecordBatch, tiles: list[_Tile]) -> pa.RecordBatch:
        """Verify pairs by exact cosine, returning ``original``, a partial ``links`` count and a nullable ``parent``."""
        sketches = _extract_sketches(batch)
        ids = numbers(batch["original"])
        weights = numbers(batch["weight"])
        link_counts = np.zeros(len(batch), np.int64)
        parents = np.full(len(batch), -1)
        for tile in tiles:
            left, right = (
                _l2_normalize(matrix(batch["vector"][rows]))
                for rows in (tile.left, tile.right)
            )
            first, second = self._first_met(
                sketches, tile.table, *tile.pairs(left @ right.T >= self.threshold)
            )
            np.add.at(
                link_counts, np.append(first, second), weights[np.append(second, first)]
            )
            leaves, roots = to_star_edges(first, second)
            parents[leaves] = roots
        result = pa.record_batch(
            {
                "original": ids,
                "links": link_counts,
                "parent": pa.array(ids[parents], mask=parents < 0),
            }
        )
        return result.filter(link_counts > 0)

    def _first_met(
        self, sketches: np.ndarray, table: int, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that collide in ``table`` but not in any earlier table."""
        for table_index, mask in enumerate(self.masks[: table + 1]):
            if not len(first):
                break
            collides = ~(
                (sketches[:, first] ^ sketches[:, second]) & mask[:, None]
            ).any(axis=0)
            first, second = (
                rows[collides == (table_index == table)] for rows in (first, second)
            )
        return first, second

    def sketches(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's sign bits, packed into a list of longs."""
        lengths = numbers(pc.list_value_length(vectors))
        signs = np.zeros((len(vectors), SKETCH_BITS), bool)
        for length in np.unique(lengths):
            hyperplanes = np.random.default_rng([self.seed, length]).standard_normal(
                (length, SKETCH_BITS)
            )
            signs[lengths == length] = (
                _l2_normalize(matrix(vectors.filter(lengths == length))) @ hyperplanes
                >= 0
            )
        return RaggedArray.of_lengths(
            _pack_sign_bits(signs).view(np.int64).ravel(),
            np.full(len(vectors), len(_SKETCH_COLUMNS)),
        ).to_lists()


def _assign_buckets(unique_vectors: DataFrame, lsh_tables: _LshTables) -> DataFrame:
    """Return one row per vector and LSH table, with the vector's id, sketch and bucket."""
    sketch = make_arrow_udf(lsh_tables.sketches, "array<long>")("vector").alias(
        "sketch"
    )
    sketches_df = materialize(
        unique_vectors.select("original", "group_id", sketch), "sketches"
    )
    sketch_words = (
        F.col("sketch")[index].alias(name) for index, name in enumerate(_SKETCH_COLUMNS)
    )
    table = F.explode(F.sequence(F.lit(0), F.lit(len(lsh_tables.masks) - 1))).alias(
        "table"
    )
    masks = [
        get_literal_at(word, F.col("table"))
        for word in lsh_tables.masks.view(np.int64).T.tolist()
    ]
    bucket = F.hash(
        *(F.col(name).bitwiseAND(mask) for name, mask in zip(_SKETCH_COLUMNS, masks))
    )
    return sketches_df.select("original", "group_id", *sketch_words, table).withColumn(
        "bucket", bucket
    )


def _map_tiles(
    entries: DataFrame,
    func: Callable[[pa.RecordBatch, list[_Tile]], pa.RecordBatch],
    schema: str,
    payloads: DataFrame | None = None,
) -> DataFrame:
    """Split buckets into tiles, join any ``payloads`` on ``original``, and apply ``func`` to each batch of tiles."""
    base_chunks = F.count("*") / PIECE_VECTORS
    target_chunks = F.least(
        base_chunks, F.greatest(base_chunks / 4, F.lit(SMALL_BUCKET_CHUNKS))
    )
    large_buckets = (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(F.ceil(target_chunks).cast("int").alias("pieces"))
        .where(F.col("pieces") > 1)
    )
    rows = (
        entries
        if payloads is None
        else lookup_join(payloads, entries, ["original"], "original")
    )
    num_chunks = F.coalesce("pieces", F.lit(1))
    tiled = (
        lookup_join(rows, large_buckets, _BUCKET_KEYS, "original", "left")
        .withColumn("piece", F.pmod(F.hash("original"), num_chunks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumns(
            {"low": F.least("piece", "partner"), "high": F.greatest("piece", "partner")}
        )
        .drop("pieces", "partner")
        .repartition(get_shuffle_partitions(entries.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions("bucket", *_TILE_KEYS, "piece")
    )
    return map_batches(
        tiled,
        lambda batches: (
            func(batch, _split_into_tiles(batch)) for batch in _rebatch_by_tile(batches)
        ),
        schema,
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    remainder = []
    for batch in filter(len, batches):
        (batch,) = (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        )
        last_tile_start = _find_tile_starts(batch)[-1]
        remainder = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from remainder


def _find_tile_starts(batch: pa.RecordBatch) -> list[int]:
    keys = np.array([numbers(batch[name]) for name in _TILE_KEYS])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
    ]


def _split_into_tiles(batch: pa.RecordBatch) -> list[_Tile]:
    table, chunk, low, high = (
        numbers(batch[name]) for name in ("table", "piece", "low", "high")
    )
    starts = _find_tile_starts(batch)
    left_sizes, right_sizes = (
        np.add.reduceat(chunk == side, starts, dtype=np.int64).tolist()
        for side in (low, high)
    )
    return [
        _Tile(
            int(table[start]),
            slice(start, start + left_size),
            slice(stop - right_size, stop),
        )
        for (start, stop), left_size, right_size in zip(
            pairwise([*starts, len(batch)]), left_sizes, right_sizes
        )
        if left_size and right_size
    ]


def _extract_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([numbers(batch[name]) for name in _SKETCH_COLUMNS]).view(np.uint64)


def _pack_sign_bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=1).view(np.uint64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length. Max-abs scaling is applied first so the squares cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
