"""Test the Jaccard similarity join and connected components against brute-force implementations."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablefeed.llm import frames, jaccard, queries
from tablefeed.llm.components import connected_components
from tablefeed.llm.jaccard import drop_near_duplicates, find_similar_groups
from tablefeed.llm.statements import SHINGLE_GROUPS_SQL
from tablefeed.llm.words import shingle_sets
from tests.llm.corpora import (
    NO_BROADCAST_OR_COALESCE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    reference_connected_components,
)
from tests.support import (
    assert_matches_sql,
    configured,
    create_df,
    in_order,
    collect_sorted,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_jaccard_clusters(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(
        [index for index, shingle_set in enumerate(sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (index, len(shingle_set), component_ids[index])
        for index, shingle_set in enumerate(sets)
    ]


def make_adversarial_corpus(seed):
    """Generate near-duplicates around the threshold, a chain of cumulative edits, and texts dominated by shared boilerplate."""
    rng = random.Random(seed)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [
                f"w{rng.randrange(30)}"
            ] * rng.randint(0, 1)
        return " ".join(words)

    texts = []
    for num_words, num_copies in [
        (12, 10),
        (40, 25),
        (120, 90),
        (300, 8),
        *((rng.randint(5, 80), 2) for _ in range(30)),
    ]:
        original = generate_text("ka", num_words, rng.random())
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + num_words // 25))
            for _ in range(num_copies)
        ]
    texts.append(generate_text("zu", 100, seed))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1))
    boilerplate = generate_text("ol", 80, seed)
    texts += [
        f"{boilerplate} {generate_text('zu', rng.randint(1, 30), rng.random())}"
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "SAME  text\n", "Été", "été"]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abA \n\x0b\x1c\xa0", max_size=24), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.string()), width).rows()
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 60)])
def test_groups_match_brute_force(spark, width, percent):
    texts = make_adversarial_corpus(width)
    assert collect_sorted(
        find_similar_groups(documents(spark, texts), width, percent)
    ) == brute_force_jaccard_clusters(texts, width, percent)


def test_groups_match_brute_force_with_split_candidate_groups_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", 6 * jaccard.MIN_DOCUMENT_WEIGHT)
    monkeypatch.setattr(jaccard, "_BUCKET_SHINGLES", 500)
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    texts = make_adversarial_corpus(7)
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert collect_sorted(
            find_similar_groups(documents(spark, texts), 4, 85)
        ) == brute_force_jaccard_clusters(texts, 4, 85)


def test_threshold_is_inclusive_and_edge_case_rows_keep_their_columns(spark):
    numbers = [str(number) for number in range(20)]
    long_text = generate_long_text()
    rows = [
        (1, " ".join(numbers)),
        (2, " ".join(numbers[:17])),
        (3, " ".join(numbers[4:])),
        (4, long_text),
        (5, f"first {long_text}"),
        (6, "twice"),
        (6, "twice"),
        (7, "twice"),
        (8, None),
        (9, None),
        (None, "twice"),
    ]
    docs = create_df(spark, "doc_id long, text string", rows).withColumn(
        "fingerprint", F.lit("own")
    )
    deduplicated_df = drop_near_duplicates(docs, words=1, percent=85)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "own") for doc_id in (None, 1, 3, 4, 6, 8, 9)
    ]


def test_drops_duplicate_rows_but_keeps_distinct_texts_with_same_id(spark):
    rows = [
        *[(1, "one text")] * 30,
        (1, "another"),
        (2, None),
        (2, None),
        (3, "third"),
        (None, "x"),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )
    assert collect_sorted(deduplicated_df) == in_order([*set(rows), (None, "x")])


def test_empty_table_returns_no_groups(spark):
    assert collect_sorted(find_similar_groups(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_tables):
    assert (
        assert_matches_sql(
            queries.shingle_groups(spark, sample_tables),
            SHINGLE_GROUPS_SQL,
            sample_tables,
        )
        > 0
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        actual = collect_sorted(
            connected_components(
                create_df(spark, "a long, b long", edges).repartition(4)
            )
        )
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_exclusive_shingle_count_avoids_one_row_per_document_and_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BUCKET_SHINGLES", 200)
    output_row_count = spark.sparkContext.accumulator(0)

    def map_groups_spy(rows, key, function, schema):
        def counting_wrapper(group):
            output = function(group)
            output_row_count.add(len(output))
            return output

        return frames.map_groups(rows, key, counting_wrapper, schema)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    texts = [
        " ".join(["common", *(f"w{doc}x{word}" for word in range(40))])
        for doc in range(200)
    ]
    sizes_df = create_df(spark, "size long", [(41,)] * len(texts))
    exclusive_counts_df = jaccard._count_exclusive_shingles(
        documents(spark, texts), jaccard._SimilarityRule(1, 50), sizes_df
    )
    assert collect_sorted(exclusive_counts_df, "own") == [(40,)] * len(texts)
    assert output_row_count.value < 2 * len(texts)


def test_near_duplicates_with_shared_edits_avoid_pairwise_group_comparisons(
    spark, monkeypatch
):
    tile_count = spark.sparkContext.accumulator(0)

    def map_groups_spy(rows, key, function, schema):
        def counting_wrapper(group):
            tile_count.add(1)
            return function(group)

        return frames.map_groups(
            rows,
            key,
            counting_wrapper if key == jaccard._TILE_KEYS else function,
            schema,
        )

    def make_near_duplicate(doc_id):
        edits = {
            doc_id // 2 % 300: f"shared{doc_id // 2}",
            doc_id * 7 % 300: f"own{doc_id}",
        }
        return " ".join(edits.get(pos, f"w{pos}") for pos in range(300))

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    groups_df = find_similar_groups(
        documents(spark, [make_near_duplicate(doc_id) for doc_id in range(1200)]), 4, 85
    )
    assert collect_sorted(groups_df) == [(doc_id, 297, 0) for doc_id in range(1200)]
    # The bound allows one outlier document to be compared with each of the group's ten chunks.
    assert tile_count.value <= 10
