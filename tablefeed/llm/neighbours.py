"""Exact top-k maximum inner product search, using a block matrix join on int8-quantised vectors.

Each vector is quantised once, and only its int8 codes are shuffled to the tiles. Each task holds a block of
queries in memory and streams over a block of candidates. The quantisation errors give lower and upper bounds
on every inner product, so each query keeps only a shortlist of candidates that could still be in its top k.
Candidates that remain after pruning across all tiles are rescored at full precision, and the exact scores
are merged with one heap per query.

With many near-duplicates, the bounds cannot prune any of them and a shortlist overflows. Only the affected
queries fall back to a second search, whose tiles carry the full-precision vectors and rescore candidates
locally. This guarantees that no neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.llm.frames import Batches, map_batches, map_groups, materialize
from tablefeed.llm.ragged import RaggedArray, numbers
from tablefeed.llm.vectors import vector_digest, matrix, select_usable_vectors
from tablefeed.plans.joins import lookup_join, salted_join
from tablefeed.plans.staging import checkpoint_with_totals, get_shuffle_partitions

# Approximate per-task memory budget for a query block, including its shortlists.
QUERY_BLOCK_BYTES = 2**27
# Number of shortlist slots per requested neighbour.
SHORTLIST_FACTOR = 4
# Approximate maximum number of vector components in a full-precision block.
BLOCK_COMPONENTS = 2**20

_PACK_VECTORS = 2048
_QUERY_BATCH_SIZE = 128
_PRODUCT_BATCH_SIZE = 2**19
_TILE_KEYS = ["length", "query_block", "candidate_block"]
_BOUNDS_SCHEMA = (
    "query_id long, vec_id long, lower double, upper double, fills_list boolean"
)
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id. Candidates with the same id as the query or a different dimension are
    skipped, so a query may return fewer than ``k`` rows, or none. Rows are dropped if the id is null, or if the
    vector is null, all zeros, or has a null or non-finite component. Duplicate ids are resolved by keeping the
    smallest valid vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df, candidate_df = (
        materialize(select_usable_vectors(df, id_column, vector_column), "vectors")
        for df in (queries, candidates)
    )
    candidate_df = _limit_duplicates(candidate_df, k + 1)

    query_window = Window.partitionBy("query_id")
    lower_bound_window = query_window.orderBy(F.desc("lower")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shortlisted, totals = checkpoint_with_totals(
        _build_shortlists(query_df, candidate_df, k)
        .withColumn("cut", F.nth_value("lower", k).over(lower_bound_window))
        .where(F.coalesce(F.col("upper") >= F.col("cut"), F.lit(True)))
        .select(
            "query_id",
            "vec_id",
            F.max("fills_list").over(query_window).alias("overflows"),
        ),
        overflowing=F.count_if("overflows"),
    )
    # Salt the join to handle skew: a vector with a large norm can be shortlisted for almost every query.
    with_vectors = salted_join(
        shortlisted.where(~F.col("overflows")), candidate_df, ["vec_id"], "query_id"
    )
    scored = map_batches(
        with_vectors.join(query_df.toDF("query_id", "query"), "query_id"),
        _rescore,
        _TOP_K_SCHEMA,
    )
    if totals["overflowing"]:
        overflow_ids = (
            shortlisted.where("overflows")
            .select(F.col("query_id").alias("vec_id"))
            .distinct()
        )
        scored = scored.union(
            _exact_search(
                materialize(
                    query_df.join(overflow_ids, "vec_id", "left_semi"), "crowded"
                ),
                candidate_df,
                k,
            )
        )
    sorted_by_query = scored.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        sorted_by_query, lambda batches: _merge_top_k(batches, k), _NEIGHBOURS_SCHEMA
    )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales * codes``, with the L2 norms of the vectors and their quantisation errors."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            scales * np.linalg.norm(values, axis=1)
            for values in (scaled, scaled - codes)
        )
        # The second term accounts for float64 rounding error.
        return cls(codes, scales, norms, errors + 1e-12 * norms)

    def rows(self, index: slice | np.ndarray) -> QuantisedVectors:
        return QuantisedVectors(*(array[index] for array in self))

    def code_products(self, other: QuantisedVectors) -> np.ndarray:
        """Compute the pairwise inner products of the int8 codes.

        NumPy's matmul is only fast for floats, so use a float dtype that represents the integer sums exactly.
        """
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        return (
            self.codes.astype(dtype, copy=False)
            @ other.codes.astype(dtype, copy=False).T
        )

    def may_reach(self, other: QuantisedVectors, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose upper bound may reach the row's threshold.

        This is a cheap prefilter based on the worst-case error in ``other``, so it has no false negatives.
        """
        products = self.code_products(other)
        max_scale = other.scales.max()
        products *= (other.scales / max_scale).astype(products.dtype)
        max_norm = other.norms.max()
        # The last term accounts for float32 rounding error.
        errors = self.errors * max_norm + (self.norms + self.errors) * (
            other.errors.max() + 1e-6 * max_norm
        )
        with np.errstate(over="ignore"):
            return (
                products
                >= ((thresholds - errors) / self.scales / max_scale).astype(
                    products.dtype
                )[:, None]
            )

    def bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all inner products with ``other``, using the Cauchy-Schwarz inequality."""
        products = self.code_products(other) * np.outer(self.scales, other.scales)
        errors = np.outer(self.errors, other.norms) + np.outer(
            self.norms + self.errors, other.errors
        )
        return products - errors, products + errors


class _Shortlists:
    """Tracks the candidates with the highest upper bounds, and the pruning threshold, for each query in a block."""

    def __init__(self, query_ids: np.ndarray, queries: QuantisedVectors, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.width = _shortlist_width(k)
        self.cuts = np.full(len(query_ids), -np.inf)
        self.lower, self.upper = np.full((2, len(query_ids), self.width), -np.inf)
        self.ids = np.zeros((len(query_ids), self.width), np.int64)

    def offer(self, ids: np.ndarray, candidates: QuantisedVectors) -> None:
        candidates = candidates._replace(codes=candidates.codes.astype(np.float32))
        for start in range(0, len(self.query_ids), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            mask = self.queries.rows(query_slice).may_reach(
                candidates, self.cuts[query_slice]
            )
            rows = start + np.flatnonzero(mask.any(axis=1))
            columns = np.flatnonzero(mask.any(axis=0))
            lower, upper = self.queries.rows(rows).bounds(candidates.rows(columns))
            is_self_match = self.query_ids[rows, None] == ids[columns]
            lower[is_self_match] = upper[is_self_match] = -np.inf
            top_indices = np.argpartition(
                np.hstack([self.upper[rows], upper]), -self.width, axis=1
            )[:, -self.width :]
            new_entries = (lower, upper, np.broadcast_to(ids[columns], lower.shape))
            for current, new in zip((self.lower, self.upper, self.ids), new_entries):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), top_indices, axis=1
                )
            self.cuts[rows] = np.maximum(
                self.cuts[rows],
                np.partition(self.lower[rows], -self.k, axis=1)[:, -self.k],
            )

    def survivors(self) -> list[pa.RecordBatch]:
        """Return the shortlisted candidates whose upper bound reaches their query's threshold.

        ``fills_list`` flags the lowest entry of a full shortlist. No evicted candidate has a higher upper bound.
        """
        rows, columns = np.nonzero(
            (self.upper >= self.cuts[:, None]) & (self.upper > -np.inf)
        )
        ids, lower, upper = (
            array[rows, columns] for array in (self.ids, self.lower, self.upper)
        )
        arrays = [
            self.query_ids[rows],
            ids,
            lower,
            upper,
            upper == self.upper.min(axis=1)[rows],
        ]
        return pa.table(
            arrays, ["query_id", "vec_id", "lower", "upper", "fills_list"]
        ).to_batches(2**16)


def _shortlist_width(k: int) -> int:
    return SHORTLIST_FACTOR * (k + 1)


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` duplicates of each vector, preferring the smallest ids.

    Ties are broken by the smaller id, so the remaining duplicates can never be in a top k. Spark also applies
    the limit on the map side, so a large group of duplicates is not shuffled to a single task.
    """
    digests = vectors.select("vec_id", vector_digest(F.col("vector")).alias("digest"))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    cutoff_ids = (
        digests.withColumn("place", row_number)
        .where(F.col("place") == max_copies)
        .selectExpr("digest", "vec_id AS last")
    )
    with_cutoff = lookup_join(
        vectors.withColumn("digest", vector_digest(F.col("vector"))),
        cutoff_ids,
        ["digest"],
        "vec_id",
        "left",
    )
    return materialize(
        with_cutoff.where(F.coalesce(F.col("vec_id") <= F.col("last"), F.lit(True)))[
            "vec_id", "vector"
        ],
        "known",
    )


def _build_shortlists(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return score bounds for each query's shortlisted candidates in each tile.

    Uses only as many tiles as the memory budget and parallelism require.
    """
    num_tasks, (num_queries, num_elements) = get_shuffle_partitions(
        queries.sparkSession
    ), _count_vectors_and_elements(queries)
    query_bytes = num_elements + 24 * _shortlist_width(k) * num_queries
    num_query_blocks = math.ceil(
        max(
            query_bytes / QUERY_BLOCK_BYTES,
            min(math.sqrt(num_tasks), num_queries / _QUERY_BATCH_SIZE),
            1,
        )
    )
    block_counts = [
        num_query_blocks,
        math.ceil(
            min(
                num_tasks / num_query_blocks,
                1 + candidates.count() // (8 * _PACK_VECTORS),
            )
        ),
    ]

    def pack(df: DataFrame, size: int) -> DataFrame:
        return map_batches(
            df,
            lambda batches: _pack_vectors(batches, size),
            "vec_id long, length int, pack binary",
        )

    tiles = _replicate_to_tiles(
        [pack(queries, _QUERY_BATCH_SIZE), pack(candidates, _PACK_VECTORS)],
        block_counts,
        F.col("length"),
    )
    tiles = tiles.repartitionById(
        math.prod(block_counts),
        F.col("query_block") * block_counts[1] + F.col("candidate_block"),
    )
    return map_batches(
        tiles.sortWithinPartitions(*_TILE_KEYS, F.desc("is_query")),
        lambda batches: _scan_tiles(batches, k),
        _BOUNDS_SCHEMA,
    )


def _exact_search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    element_counts = [
        max(_count_vectors_and_elements(df)[1], 1) for df in (queries, candidates)
    ]
    # Shrink the blocks below the maximum size if needed, so that every task gets a tile.
    block_size = min(
        BLOCK_COMPONENTS,
        math.sqrt(
            element_counts[0]
            * element_counts[1]
            / get_shuffle_partitions(queries.sparkSession)
        ),
    )
    block_counts = [
        math.ceil(count / max(block_size, 1024)) for count in element_counts
    ]
    tiles = _replicate_to_tiles([queries, candidates], block_counts, F.size("vector"))
    return map_groups(
        tiles, _TILE_KEYS, lambda tile: _search_tile(tile, k), _TOP_K_SCHEMA
    )


def _count_vectors_and_elements(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(
        F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))
    ).first()


def _replicate_to_tiles(
    sides: list[DataFrame], block_counts: list[int], length: Column
) -> DataFrame:
    """Hash each query and candidate row to a block, and replicate it once per block of the other side."""

    def replicate_side(side: int) -> DataFrame:
        return (
            sides[side]
            .withColumn("length", length)
            .select(
                "*",
                F.lit(side == 0).alias("is_query"),
                F.pmod(F.hash("vec_id"), F.lit(block_counts[side])).alias(
                    _TILE_KEYS[1 + side]
                ),
                F.explode(
                    F.sequence(F.lit(0), F.lit(block_counts[1 - side] - 1))
                ).alias(_TILE_KEYS[2 - side]),
            )
        )

    return replicate_side(0).unionByName(replicate_side(1))


def _record_dtype(length: int) -> np.dtype:
    return np.dtype(
        [
            ("id", "<i8"),
            ("codes", "i1", (length,)),
            *((name, "<f8") for name in QuantisedVectors._fields[1:]),
        ]
    )


def _group_by_length(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = numbers(pc.list_value_length(batch["vector"]))
        yield from (
            (length, batch.filter(lengths == length))
            for length in np.unique(lengths).tolist()
        )


def _pack_vectors(batches: Batches, size: int) -> Batches:
    """Quantise vectors and serialise up to ``size`` per row, keyed by the id of the first vector."""
    for length, batch in _group_by_length(batches):
        arrays = [
            numbers(batch["vec_id"]),
            *QuantisedVectors.of(matrix(batch["vector"])),
        ]
        records = np.rec.fromarrays(arrays, _record_dtype(length))
        packs = [
            records[start : start + size].tobytes()
            for start in range(0, len(records), size)
        ]
        lengths = np.full(len(packs), length, np.int32)
        yield pa.record_batch(
            {"vec_id": arrays[0][::size], "length": lengths, "pack": packs}
        )


def _unpack_vectors(packed: bytes, length: int) -> tuple[np.ndarray, QuantisedVectors]:
    records = np.frombuffer(packed, _record_dtype(length))
    return records["id"].copy(), QuantisedVectors(
        *(records[name].copy() for name in QuantisedVectors._fields)
    )


def _scan_tiles(batches: Batches, k: int) -> Batches:
    """Build the shortlists for each tile. Input must be sorted by tile, with queries before candidates."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (length, *_), tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        shortlists = None
        for is_query, packs in groupby(tile, itemgetter("is_query")):
            if is_query:
                shortlists = _Shortlists(
                    *_unpack_vectors(b"".join(row["pack"] for row in packs), length), k
                )
            elif shortlists:
                for row in packs:
                    shortlists.offer(*_unpack_vectors(row["pack"], length))
                yield from shortlists.survivors()


def _rescore(batches: Batches) -> Batches:
    """Compute the exact score of each query-candidate pair, emitting ids and scores as single-element lists."""
    for _, pairs in _group_by_length(batches):
        columns = numbers(pairs["vec_id"]), (
            matrix(pairs["vector"]) * matrix(pairs["query"])
        ).sum(axis=1)
        list_columns = (
            RaggedArray(values, np.arange(len(pairs) + 1)).to_lists()
            for values in columns
        )
        yield pa.record_batch(
            [pairs["query_id"], *list_columns], ["query_id", "ids", "scores"]
        )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within a tile, in descending order of score."""
    ids = numbers(tile["vec_id"])
    vectors = matrix(tile["vector"])
    is_query = numbers(tile["is_query"])
    if is_query.all() or not is_query.any():
        is_query = np.zeros(len(ids), bool)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    ids = ids[~is_query]
    candidates = vectors[~is_query]
    quantised_queries = QuantisedVectors.of(queries)
    quantised_candidates = QuantisedVectors.of(candidates)
    top_ids = [np.zeros(0, np.int64)]
    top_scores = [np.zeros(0)]
    batch_size = max(_PRODUCT_BATCH_SIZE // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        query_slice = slice(start, start + batch_size)
        lower, upper = quantised_queries.rows(query_slice).bounds(quantised_candidates)
        is_not_self = query_ids[query_slice, None] != ids
        lower[~is_not_self] = -np.inf
        thresholds = np.partition(lower, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        for query, mask in zip(
            queries[query_slice], is_not_self & (upper >= thresholds[:, None])
        ):
            # A row-wise sum gives identical vectors identical scores, which matmul does not guarantee.
            exact_scores = (candidates[mask] * query).sum(axis=1)
            top_indices = np.lexsort((ids[mask], -exact_scores))[:k]
            top_ids.append(ids[mask][top_indices])
            top_scores.append(exact_scores[top_indices])
    lengths = list(map(len, top_ids[1:]))
    list_columns = (
        RaggedArray.of_lengths(np.concatenate(arrays), lengths).to_lists()
        for arrays in (top_ids, top_scores)
    )
    return pa.table([query_ids, *list_columns], ["query_id", "ids", "scores"])


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge partial results into a ranked top ``k`` per query. Input must be sorted by query.

    Each query uses a min-heap whose root is the worst candidate retained so far.
    """
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    ranked = []
    for query_id, partial_results in groupby(rows, itemgetter(0)):
        heap: list[tuple[float, int]] = []
        for _, ids, scores in partial_results:
            for vec_id, score in zip(ids, scores):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif heapq.heappushpop(heap, (score, -vec_id)) == (score, -vec_id):
                    break
        ranked += [
            (query_id, rank, -neg_id, score)
            for rank, (score, neg_id) in enumerate(sorted(heap, reverse=True), 1)
        ]
        if len(ranked) >= 2**14:
            yield pa.record_batch(list(zip(*ranked)), schema=schema)
            ranked = []
    if ranked:
        yield pa.record_batch(list(zip(*ranked)), schema=schema)
