"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. Two similar documents share at least one shingle
in their prefixes, and at least ``m`` if both prefixes are extended by ``m - 1``. Each document uses
the ``m`` that minimizes the estimated cost of filtering and verifying its candidates.

Document pairs are never materialized as rows. Likely matches are grouped into blocks (``family``),
which are split into chunks (``piece``). The prefix index is joined at the block level, and each task
compares a tile of bounded size made up of at most two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.components import EDGE_SCHEMA, connected_components
from tablefeed.llm.frames import (
    join_by_id,
    map_batches,
    map_groups,
    releasing_shuffles,
    materialize,
    select_texts,
)
from tablefeed.llm.ragged import RaggedArray, slice_batches, numbers
from tablefeed.llm.words import shingle_sets
from tablefeed.plans.joins import lookup_join, salted_join
from tablefeed.plans.staging import pin

# Upper bound on the number of prefix matches that a document can require.
MAX_MATCHES = 8
# Cost of verifying one shingle, relative to reading one prefix index entry.
VERIFY_COST = 0.05
# Target number of shingles per tile side, and the minimum that each document counts towards it.
CELL_SHINGLES = 2**18
MIN_DOCUMENT_WEIGHT = 2**11

# Target shingles per bucket in the prefilter, and the number that a task buffers before flushing.
_BUCKET_SHINGLES = 2**16
_SHINGLE_BUFFER_SIZE = 2**19
# Per-owner counts are aggregated in partitions the size of this many buckets.
_COUNT_BUCKETS = 2**5
_CELL_COLUMNS = ["family", "pieces"]
_COMPARISON_COLUMNS = ["doc_id", "side", "matches", "shingles", "prefix"]
_TILE_KEYS = ["family_0", "piece_0", "family_1", "piece_1"]


def find_similar_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are connected if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent``. A shorter text forms a single shingle. Null texts and texts without words match
    nothing. For duplicate ids one text is chosen deterministically, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output. Each text is processed whole, using about
    40 times its size in memory. Shingles and sets are compared by hashes of at least 64 bits.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent from 1 to 100")
    texts = select_texts(docs, id_column, text_column)
    rule = _SimilarityRule(words, percent)
    summaries = pin(
        map_batches(
            texts,
            rule.summarise,
            "doc_id long, fingerprint binary, tag long, size long",
        )
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("fingerprint", "tag", "size")).alias("first"),
            F.count("*").alias("texts"),
        )
        .select("doc_id", "first.*", "texts")
    )
    non_empty = summaries.where(F.col("size") > 0)
    distinct_sets = pin(
        non_empty.groupBy("fingerprint", "tag", "size").agg(
            F.min("doc_id").alias("original"),
            F.min_by("texts", "doc_id").alias("texts"),
            F.count("*").alias("copies"),
        )
    )
    duplicated_sets = distinct_sets.where(F.col("copies") > 1).select(
        "fingerprint", "original"
    )
    exact_edges = lookup_join(
        non_empty, duplicated_sets, ["fingerprint"], "doc_id"
    ).select("doc_id", "original")

    # Prune sets whose prefix holds only exclusive shingles, as they have no candidates. This removes most sets.
    candidates = (
        distinct_sets.join(
            _count_exclusive_shingles(texts, rule, non_empty), "tag", "left"
        )
        .where(F.coalesce("own", F.lit(0)) <= rule.slack(F.col("size")))
        .select(F.col("original").alias("doc_id"), "tag", "texts")
    )
    schema = "doc_id long, shingles array<long>, texts long"
    with releasing_shuffles(docs.sparkSession):
        sets = materialize(
            map_batches(join_by_id(texts, candidates, how="inner"), rule.sets, schema),
            "shingles",
        )
    sets = sets.where(F.col("texts") == 1).union(
        sets.where(F.col("texts") > 1).dropDuplicates(["doc_id"])
    )
    edges = _find_edges(_with_prefixes(sets, rule), rule)
    components = connected_components(edges.union(exact_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    return summaries.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each group from :func:`find_similar_groups`, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = find_similar_groups(docs, words, percent, id_column, text_column)
    ids_to_drop = groups.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(id_column)
    )
    retained = join_by_id(docs, ids_to_drop, id_column, "left_anti")
    duplicate_ids = pin(
        docs.select(id_column)
        .dropna()
        .groupBy(id_column)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return retained
    # Shuffle only the texts that have a duplicate id.
    deduplicated = join_by_id(retained, duplicate_ids, id_column).dropDuplicates(
        [id_column, text_column]
    )
    return join_by_id(retained, duplicate_ids, id_column, "left_anti").unionByName(
        deduplicated
    )


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle width and similarity threshold, with the executor-side operations that depend on them."""

    words: int
    percent: int

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a document's shingles that a matching document can lack."""
        return F.floor(size * (100 - self.percent) / 100)

    def core_slack(self, size: Column) -> Column:
        """Return the tighter :meth:`slack` bound for a matching document of equal or greater size."""
        return F.floor(size * (100 - self.percent) / (100 + self.percent))

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.words)
            fingerprints = pa.array(
                [xxhash.xxh3_128_digest(row.tobytes()) for row in sets.rows()],
                pa.binary(),
            )
            summary = {
                "fingerprint": fingerprints,
                "tag": _hash_sets(sets),
                "size": sets.lengths,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **summary})

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shingle sets whose hash matches their row's ``tag``."""
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.words)
            shingled = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": sets.to_lists(),
                    "texts": batch["texts"],
                }
            )
            yield shingled.filter(_hash_sets(sets) == numbers(batch["tag"]))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return enough edges to connect all similar documents across a tile's two sides, or within its only side."""
        tile = tile.sort_by("side")
        ids, sides, matches = (
            numbers(tile[name]) for name in ("doc_id", "side", "matches")
        )
        sets = RaggedArray.of_lists(tile["shingles"])
        prefixes = RaggedArray.of_lists(tile["prefix"])
        vocabulary, codes = np.unique(sets.values, return_inverse=True)
        sets, sizes = RaggedArray(codes, sets.offsets), sets.lengths
        prefixes = RaggedArray(
            np.searchsorted(vocabulary, prefixes.values), prefixes.offsets
        )
        in_probe = np.zeros(len(vocabulary), bool)
        component = np.arange(len(ids))

        def count_overlaps(
            rows: RaggedArray, probe: int, candidates: np.ndarray
        ) -> np.ndarray:
            candidate_rows = rows.take(candidates)
            in_probe[rows.row(probe)] = True
            counts = candidate_rows.sums(in_probe[candidate_rows.values])
            in_probe[rows.row(probe)] = False
            return counts

        for probe in np.flatnonzero(sides == 0):
            size_mask = 100 * np.minimum(
                sizes, sizes[probe]
            ) >= self.percent * np.maximum(sizes, sizes[probe])
            candidates = np.flatnonzero(
                size_mask & (sides == sides[-1]) & (component != component[probe])
            )
            candidates = candidates[candidates > probe]
            if candidates.size:
                candidates = candidates[
                    count_overlaps(prefixes, probe, candidates)
                    >= np.minimum(matches[candidates], matches[probe])
                ]
                overlap = count_overlaps(sets, probe, candidates)
                similar = candidates[
                    100 * overlap
                    >= self.percent * (sizes[candidates] + sizes[probe] - overlap)
                ]
                component[np.isin(component, component[similar])] = component[probe]
        has_parent = ids != ids[component]
        return pa.table({"node": ids[has_parent], "parent": ids[component][has_parent]})


def _hash_sets(sets: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each set, so that exact duplicates count as a single owner of their shingles."""
    return sets.sums(sets.values)


def _count_exclusive_shingles(
    texts: DataFrame, rule: _SimilarityRule, summaries: DataFrame
) -> DataFrame:
    """Return ``own`` for each ``tag``: a lower bound on the number of shingles that occur in no other set.

    This prefilter lets most documents skip the full frequency count. It samples one hash range, twice
    as wide as a prefix requires. A document with too few exclusive shingles in that range goes on to
    the full count, so no matches are lost.

    In a large corpus the shingles in a bucket rarely share an owner, so owners are also shuffled as packed arrays.
    """
    sample_fraction = min(2 * (100 - rule.percent) + 4, 100) / 100
    num_buckets = (
        int(sample_fraction * (summaries.agg(F.sum("size")).first()[0] or 0))
        // _BUCKET_SHINGLES
        + 1
    )

    def sample_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingles, owners = [], []
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], rule.words)
            tags = _hash_sets(sets)
            sets = sets.where(sets.values & 0xFFFF < sample_fraction * 0x10000)
            shingles.append(sets.values)
            owners.append(np.repeat(tags, sets.lengths))
            if sum(map(len, shingles)) >= _SHINGLE_BUFFER_SIZE:
                yield _bucket_shingles(
                    np.concatenate(shingles), np.concatenate(owners), num_buckets
                )
                shingles, owners = [], []
        if shingles:
            yield _bucket_shingles(
                np.concatenate(shingles), np.concatenate(owners), num_buckets
            )

    def find_exclusive_owners(bucket: pa.Table) -> pa.Table:
        packed = (
            RaggedArray.of_bytes(bucket[name].combine_chunks())
            for name in ("lone", "owners", "repeated")
        )
        exclusive, owners, repeated = (
            column.values.view(np.int64) for column in packed
        )
        _, owners, _ = _split_by_ownership(exclusive, owners, repeated)
        return _partition_tags(owners, num_buckets // _COUNT_BUCKETS + 1)

    def count_by_owner(partition: pa.Table) -> pa.Table:
        owners = RaggedArray.of_bytes(partition["tags"].combine_chunks()).values.view(
            np.int64
        )
        tags, counts = np.unique(owners, return_counts=True)
        return pa.table({"tag": tags, "own": counts})

    bucketed = map_batches(
        texts,
        sample_and_bucket,
        "bucket long, lone binary, owners binary, repeated binary",
    )
    exclusive_owners = map_groups(
        bucketed, ["bucket"], find_exclusive_owners, "share long, tags binary"
    )
    return map_groups(exclusive_owners, ["share"], count_by_owner, "tag long, own long")


def _partition_tags(tags: np.ndarray, num_partitions: int) -> pa.Table:
    """Hash-partition tags into one packed row per partition, keeping duplicates."""
    partition_ids = tags % num_partitions
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
    )
    starts = np.flatnonzero(np.diff(partition_ids[order], prepend=-1))
    packed = (
        RaggedArray(tags[order], np.append(starts, len(order)))
        .to_binary()
        .cast(pa.binary())
    )
    return pa.table({"share": partition_ids[order[starts]], "tags": packed})


def _bucket_shingles(
    shingles: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket. To avoid skew, each is emitted once, without owners if it has several."""
    exclusive, owners, repeated = _split_by_ownership(shingles, owners, shingles[:0])
    shingles = np.concatenate([exclusive, repeated])
    bucket_ids = (shingles >> 16) % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    bucket_indices = RaggedArray(order, np.append(starts, len(order)))
    exclusive = bucket_indices.where(order < len(owners))
    repeated = bucket_indices.where(order >= len(owners))
    columns = {
        "lone": (shingles, exclusive),
        "owners": (owners, exclusive),
        "repeated": (shingles, repeated),
    }
    packed = {
        name: RaggedArray(values[indices.values], indices.offsets)
        .to_binary()
        .cast(pa.binary())
        for name, (values, indices) in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[starts]], **packed})


def _split_by_ownership(
    shingles: np.ndarray, owners: np.ndarray, repeated: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct single-owner shingles, their owners, and the shared shingles, including ``repeated``."""
    encoded = pa.array(np.concatenate([shingles, repeated])).dictionary_encode()
    distinct, (codes, repeated_codes) = numbers(encoded.dictionary), np.split(
        numbers(encoded.indices), [len(shingles)]
    )
    owner = np.zeros(len(distinct), np.int64)
    is_exclusive = np.ones(len(distinct), bool)
    owner[codes] = owners
    is_exclusive[codes[owner[codes] != owners]] = is_exclusive[repeated_codes] = False
    return distinct[is_exclusive], owner[is_exclusive], distinct[~is_exclusive]


def _with_prefixes(sets: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return the documents that can have a match, with the shared part of their prefix and its required ``matches``.

    For a similar document of equal or greater size, the matches fall within the first ``core`` prefix shingles.
    ``anchors`` are blocking keys: the minimum and maximum hash of the shingles whose frequency is close to the
    document's median, so near duplicates usually agree on them. Less frequent (``rare``) shingles are excluded:
    in very large clusters even edits are shared, and each could create a block that is compared with all the others.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().where(F.col("count") > 1), "frequencies"
    )
    # Shingles with a null count are exclusive to one document, and sort first.
    num_shared = F.count("count").cast("int").alias("sharing")
    ordered = (
        salted_join(
            postings, frequencies, ["shingle"], "doc_id", "left", sizes=frequencies
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("all"),
            num_shared,
        )
        .select(
            "doc_id",
            F.col("all.shingle").alias("shingles"),
            F.slice(
                "all", F.size("all") - F.col("sharing") + 1, F.col("sharing")
            ).alias("shared"),
        )
    )
    size = F.size("shingles").cast("long")
    num_exclusive = F.size("shingles") - F.size("shared")

    def prefix_length(slack: Column, matches: Column) -> Column:
        return F.greatest(slack - num_exclusive + matches, F.lit(0)).cast("int")

    def estimate_cost(matches: Column) -> Column:
        # Each candidate needs at least `matches` index hits, which bounds the number of candidates.
        posting_sizes = F.slice(
            F.col("shared.count"), 1, prefix_length(rule.slack(size), matches)
        )
        hits = F.aggregate(
            posting_sizes, F.lit(0.0), lambda acc, doc_count: acc + doc_count - 1
        )
        return F.struct(
            (hits + VERIFY_COST * size * hits / matches).alias("cost"),
            matches.alias("matches"),
        )

    match_options = F.sequence(
        F.lit(1), F.least(F.lit(MAX_MATCHES), size - rule.slack(size)).cast("int")
    )
    optimal_matches = F.array_min(F.transform(match_options, estimate_cost))["matches"]
    candidates = ordered.where(num_exclusive <= rule.slack(size)).withColumn(
        "matches", optimal_matches
    )
    prefix = F.slice(
        F.col("shared.shingle"), 1, prefix_length(rule.slack(size), F.col("matches"))
    )
    core = F.when(
        num_exclusive <= rule.core_slack(size),
        prefix_length(rule.core_slack(size), F.col("matches")),
    ).otherwise(0)
    median = F.get("shared", (F.size("shared") / 2).cast("int"))["count"]
    near_median = F.filter(
        "shared", lambda entry: entry["count"].between(median / 2, median * 2)
    )["shingle"]
    columns = {
        "prefix": prefix,
        "core": core,
        "rare": num_exclusive
        + F.size(F.filter("shared", lambda entry: entry["count"] < median / 2)),
        "weight": F.greatest(size, F.lit(MIN_DOCUMENT_WEIGHT)),
        "anchors": F.array_distinct(
            F.array(F.array_min(near_median), F.array_max(near_median))
        ),
    }
    return materialize(candidates.withColumns(columns).drop("shared"), "prefixes")


def _find_edges(docs: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return edges that connect all similar documents.

    A block holds either documents with the same first anchor, or a large group already known to be connected.
    The latter needs no internal comparisons, so large clusters of near duplicates cost only a few per document.
    """
    hub_edges = _find_hub_edges(docs, rule)
    has_hub = F.col("hub").isNotNull()
    keyed = join_by_id(docs, hub_edges, how="left").withColumns(
        {
            "kind": F.when(has_hub, "linked")
            .when(F.col("core") > 0, "core")
            .otherwise("loose"),
            "key": F.coalesce("hub", F.col("anchors")[0]),
        }
    )
    blocks = pin(
        keyed.groupBy("kind", "key").agg(
            F.min("doc_id").alias("family"),
            F.count("*").alias("members"),
            _num_chunks(),
        )
    )
    members = lookup_join(keyed, blocks, ["kind", "key"], "doc_id").withColumn(
        "piece", _piece()
    )
    members = materialize(
        members.select(
            "doc_id", *_CELL_COLUMNS, "piece", "shingles", "prefix", "matches", "core"
        ),
        "members",
    )

    # Two documents with empty core prefixes cannot match, so only "core" blocks need a self-join.
    self_join_blocks = blocks.where((F.col("kind") == "core") & (F.col("members") > 1))
    pairs = _candidate_family_pairs(members).union(
        self_join_blocks.select(*_CELL_COLUMNS, *_CELL_COLUMNS)
    )
    for side in "01":
        pairs = pairs.withColumn(
            f"piece_{side}",
            F.explode(F.sequence(F.lit(0), F.col(f"pieces_{side}") - 1)),
        )
    chunks = [
        F.struct(
            F.col(f"family_{side}").alias("family"),
            F.col(f"piece_{side}").alias("piece"),
        )
        for side in "01"
    ]
    tile_assignments = pin(
        pairs.where(chunks[0] <= chunks[1])
        .select(
            *_TILE_KEYS,
            F.posexplode(F.array_distinct(F.array(*chunks))).alias("side", "cell"),
        )
        .select(*_TILE_KEYS, F.xxhash64(*_TILE_KEYS).alias("spread"), "side", "cell.*")
    )
    tiles = salted_join(tile_assignments, members, ["family", "piece"], "spread")
    return map_groups(
        tiles.select(*_TILE_KEYS, *_COMPARISON_COLUMNS),
        _TILE_KEYS,
        rule.link,
        EDGE_SCHEMA,
    ).union(hub_edges)


def _find_hub_edges(docs: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return ``doc_id`` and ``hub`` for documents connected to the hub (most representative document) of a hot anchor.

    A near duplicate that loses one anchor to an edit usually keeps the other. Groups that overlap in
    such a document are merged under one hub.
    """
    docs = docs.withColumn("anchor", F.explode("anchors"))
    anchors = docs.groupBy("anchor").agg(
        F.min_by("doc_id", F.struct("rare", "doc_id")).alias("hub"), _num_chunks()
    )
    anchors = pin(anchors.where(F.col("pieces") > 1))
    if anchors.isEmpty():
        return anchors.select(F.col("hub").alias("doc_id"), "hub")
    all_chunk_ids = F.sequence(F.lit(0), F.col("pieces") - 1)
    chunk_ids = F.when(F.col("doc_id") == F.col("hub"), all_chunk_ids).otherwise(
        F.array(_piece())
    )
    tiles = lookup_join(docs, anchors, ["anchor"], "doc_id").withColumns(
        {"piece": F.explode(chunk_ids), "side": F.lit(0)}
    )

    def link_to_hub(tile: pa.Table) -> pa.Table:
        hub = tile["hub"][0].as_py()
        edges = rule.link(tile)
        nodes = numbers(edges["node"])
        parents = numbers(edges["parent"])
        root = np.append(parents[nodes == hub], hub)[0]
        connected = np.append(nodes[parents == root], root)
        return pa.table({"node": connected, "parent": np.full(len(connected), hub)})

    tiles = tiles.select("anchor", "piece", "hub", *_COMPARISON_COLUMNS)
    groups = connected_components(
        map_groups(tiles, ["anchor", "piece"], link_to_hub, EDGE_SCHEMA)
    ).toDF("doc_id", "hub")
    return pin(groups.union(groups.select("hub", "hub").distinct()))


def _candidate_family_pairs(members: DataFrame) -> DataFrame:
    """Return the block pairs, lower id first, that share enough prefix shingles for two of their members to match."""
    index = pin(
        members.select(
            "family",
            "pieces",
            "matches",
            "core",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "family", "pieces")
        .agg(
            F.min("matches").alias("matches"),
            F.max(F.col("place") < F.col("core")).alias("in_core"),
        )
    )
    left_df, right_df = (
        index.select(
            "shingle", F.struct(*_CELL_COLUMNS, "matches", "in_core").alias(name)
        )
        for name in "ab"
    )
    left, right = F.col("a"), F.col("b")
    ordered_pair = F.least(left, right), F.greatest(left, right)
    pair_keys = [
        ordered_pair[side][name].alias(f"{name}_{side}")
        for side in (0, 1)
        for name in _CELL_COLUMNS
    ]
    return (
        salted_join(left_df.where(left.in_core), right_df, ["shingle"], "a")
        # A shingle in both core prefixes joins in both directions, so count it only once.
        .where(
            (left.family < right.family)
            | ((left.family > right.family) & ~right.in_core)
        )
        .groupBy(*pair_keys)
        .agg(
            (F.count("*") >= F.min(F.least(left.matches, right.matches))).alias(
                "is_enough"
            )
        )
        .where("is_enough")
        .drop("is_enough")
    )


def _num_chunks() -> Column:
    return F.ceil(F.sum("weight") / CELL_SHINGLES).cast("int").alias("pieces")


def _piece() -> Column:
    return F.pmod(F.hash("doc_id"), F.col("pieces"))
