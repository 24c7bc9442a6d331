"""Plan primitives match naive single-task results and distribute skewed keys across partitions."""

import re
from collections import Counter
from random import Random
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablefeed.operators.offsets import assign_offsets
from tablefeed.plans import numbering, running, staging
from tablefeed.plans.groups import get_top_row_per_key
from tablefeed.plans.joins import interval_join, lookup_join
from tablefeed.plans.numbering import number_rows, number_within_groups
from tablefeed.plans.running import (
    with_asof_aggregate,
    with_preceding_aggregate,
    with_previous_row,
)
from tablefeed.plans.spans import MAX_SPANS, compute_covering_spans
from tablefeed.plans.tasks import run_concurrently
from tests.support import (
    at,
    configured,
    create_df,
    in_order,
    get_physical_plan,
    collect_sorted,
)

SKEWED_KEYS = ["hot", "hot", "hot", "Hot", "cold"]
# Use many shuffle partitions and prevent AQE from splitting the skewed ones.
SKEW_JOIN_DISABLED_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    """Disable broadcast joins and partition coalescing so small tables are planned like large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        yield


def get_largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition. Reads all columns, as partitions are split by byte size."""
    partition_sizes = Counter(
        row[0] for row in collect_sorted(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_number_rows_is_sequential_for_identical_rows(spark):
    numbered_df = number_rows(
        spark.range(0, 4000, 1, 16).select(F.lit("same").alias("key")),
        ["key"],
        "n",
        first=5,
    )
    assert collect_sorted(numbered_df, "n") == [(n,) for n in range(5, 4005)]
    assert get_largest_partition_share(numbered_df) < 0.5


def test_numbering_handles_empty_input(spark):
    assert collect_sorted(number_rows(spark.range(0), ["id"], "n")) == []
    assert (
        collect_sorted(
            number_within_groups(
                spark.range(0).withColumn("key", F.lit(1)), ["key"], ["id"], "n"
            )
        )
        == []
    )


@pytest.mark.parametrize("small_group", [0, numbering.SMALL_GROUP])
def test_number_within_groups_handles_split_and_unsplit_groups(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(numbering, "SMALL_GROUP", small_group)
    rng = Random(1)
    rows = sorted((rng.choice(SKEWED_KEYS), position) for position in range(600))
    group_sizes = Counter(key for key, _ in rows)
    seen = Counter()
    expected = []
    for key, position in rows:
        seen[key] += 1
        expected.append((key, position, seen[key], group_sizes[key]))
    df = create_df(spark, "key string, position int", rng.sample(rows, len(rows)))
    numbered_df = number_within_groups(df, ["key"], ["position"], "n")
    assert collect_sorted(numbered_df, "key", "position", "n", "group_size") == expected


def test_large_groups_are_split_across_partitions_despite_tied_sort_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "SMALL_GROUP", 100)
    key = F.when(F.col("id") % 5 < 4, -(F.col("id") % 2) - 1).otherwise(
        F.col("id") % 100
    )
    df = spark.range(0, 10_000, 1, 16).select(
        key.alias("key"), F.lit("same").alias("time")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = number_within_groups(df, ["key"], ["time"], "n")
        group_sizes = Counter(key for (key,) in collect_sorted(df, "key"))
        expected = [
            (key, n, size)
            for key, size in group_sizes.items()
            for n in range(1, size + 1)
        ]
        assert collect_sorted(numbered_df, "key", "n", "group_size") == expected
        assert get_largest_partition_share(numbered_df) < 0.15


@pytest.mark.parametrize("block_width", [1, 16, 10**6])
@pytest.mark.parametrize(("fold", "plain"), [(F.sum, sum), (F.max, max)])
def test_preceding_aggregate_is_independent_of_block_width(
    spark, block_width, fold, plain
):
    rng = Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, -4, 1, 9]))
        for n in rng.sample(range(-300, 300), 150)
    ]

    def aggregate_preceding(key: str, position: int) -> int | None:
        values = [
            value
            for row_key, n, value in rows
            if row_key == key and n < position and value is not None
        ]
        return plain(values) if values else None

    df = create_df(spark, "key string, n bigint, value bigint", rows)
    result_df = with_preceding_aggregate(
        df, ["key"], "n", "before", fold, F.col("value"), block_width
    )
    assert collect_sorted(result_df) == in_order(
        (*row, aggregate_preceding(*row[:2])) for row in rows
    )


def test_sparse_preceding_aggregate_uses_hierarchical_blocks(spark, monkeypatch):
    rng = Random(4)
    partition_keys = []
    original_earlier = running._earlier
    positions = sorted(rng.sample(range(-(10**9), 10**9), 400))
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, -4, 1, 9])) for n in positions
    ]
    monkeypatch.setattr(running, "CARRIED_BLOCKS", 64)
    monkeypatch.setattr(
        running,
        "_earlier",
        lambda by, order: partition_keys.append(list(by))
        or original_earlier(by, order),
    )

    def sum_preceding(key: str, position: int) -> int | None:
        values = [
            value
            for row_key, n, value in rows
            if row_key == key and n < position and value is not None
        ]
        return sum(values) if values else None

    df = create_df(spark, "key string, n bigint, value bigint", rows)
    result_df = with_preceding_aggregate(
        df, ["key"], "n", "before", F.sum, F.col("value"), is_sparse=True
    )
    assert collect_sorted(result_df) == in_order(
        (*row, sum_preceding(*row[:2])) for row in rows
    )
    # Only the top-level window is partitioned by key alone, and its blocks are wide enough that two cover all rows.
    assert partition_keys == [["key"], *[["key", "_block"]] * 4]


def test_previous_row_is_found_across_empty_blocks(spark):
    rows = [("a", -1, "x"), ("a", 10**9, None), ("a", 10**9 + 1, "z")]
    result_df = with_previous_row(
        create_df(spark, "key string, n bigint, value string", rows),
        ["key"],
        "n",
        ["value"],
    )
    assert collect_sorted(result_df, "n", "previous.value") == [
        (-1, None),
        (10**9, "x"),
        (10**9 + 1, None),
    ]


def test_asof_aggregate_includes_only_strictly_earlier_events(spark):
    rng = Random(3)
    events = [
        (rng.choice(SKEWED_KEYS), rng.randint(-40, 40), rng.randint(1, 5))
        for _ in range(200)
    ]
    probes = [
        (rng.choice([*SKEWED_KEYS, "unseen"]), rng.randint(-50, 50)) for _ in range(60)
    ]
    expected = [
        (
            key,
            at,
            sum(size for event_key, ts, size in events if event_key == key and ts < at)
            or None,
        )
        for key, at in probes
    ]
    probes_df = create_df(spark, "key string, at bigint", probes)
    events_df = create_df(spark, "key string, at bigint, size bigint", events)
    assert collect_sorted(
        with_asof_aggregate(probes_df, events_df, ["key"], "at", "size", F.sum, 8)
    ) == in_order(expected)


@pytest.mark.parametrize(
    ("threshold", "join"), [("-1", "SortMergeJoin"), ("1MB", "BroadcastHashJoin")]
)
def test_interval_join_matches_each_pair_once_without_nested_loop(
    spark, threshold, join
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = Random(4)
    points = [
        (n, rng.choice(SKEWED_KEYS), rng.choice([rng.randint(-99, 99), 7, 2**62]))
        for n in range(200)
    ]
    lower_bounds = [rng.randint(-99, 99) for _ in range(80)]
    intervals = [
        (rng.choice(SKEWED_KEYS), low, low + rng.choice([-1, 0, 1, 3, 17, 64, 10**12]))
        for low in lower_bounds
    ]
    intervals.append(("hot", -(2**63), 2**63 - 1))
    joined_df = interval_join(
        create_df(spark, "n int, key string, at bigint", points),
        create_df(spark, "key string, low bigint, high bigint", intervals),
        ["key"],
        *map(F.col, ["at", "low", "high"]),
        spread_by="n",
    )
    expected = [
        (n, low, high)
        for n, key, at in points
        for other_key, low, high in intervals
        if key == other_key and low <= at <= high
    ]
    assert collect_sorted(joined_df, "n", "low", "high") == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(joined_df)
    assert set(re.findall(r"\w+Join", get_physical_plan(joined_df))) == {join}


@pytest.mark.parametrize(("text_bytes", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, text_bytes, is_broadcast
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    lookup_df = (
        spark.range(100)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max(F.repeat(F.lit("x"), text_bytes)))
    )
    joined_df = lookup_join(
        spark.range(10_000).withColumn("key", F.col("id") % 200),
        lookup_df,
        ["key"],
        "id",
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 5000


def test_left_lookup_join_distributes_hot_key_and_keeps_unmatched_rows(spark):
    df = spark.range(0, 30_000, 1, 16).withColumn(
        "key", F.when(F.col("id") > 0, "hot").otherwise("unknown")
    )
    with configured(spark, SKEW_JOIN_DISABLED_CONF):
        joined_df = lookup_join(
            df,
            create_df(spark, "key string, fact int", [("hot", 1), ("unused", 2)]),
            ["key"],
            "id",
            "left",
        )
        assert Counter(collect_sorted(joined_df, "key", "fact")) == {
            ("hot", 1): 29_999,
            ("unknown", None): 1,
        }
        assert get_largest_partition_share(joined_df) < 1 / 16


def test_interval_join_distributes_points_with_same_timestamp(spark):
    points_df = spark.range(0, 30_000, 1, 16).withColumns(
        {"key": F.lit("hot"), "at": F.least("id", F.lit(7))}
    )
    intervals_df = create_df(
        spark, "key string, low bigint, high bigint", [("hot", 0, 3), ("hot", 4, 7)]
    )
    with configured(spark, SKEW_JOIN_DISABLED_CONF):
        joined_df = interval_join(
            points_df,
            intervals_df,
            ["key"],
            *map(F.col, ["at", "low", "high"]),
            spread_by="id",
        )
        assert Counter(collect_sorted(joined_df, "low")) == {(0,): 4, (4,): 29_996}
        assert get_largest_partition_share(joined_df) < 0.2


def test_interval_join_limits_skew_when_one_third_of_points_share_a_timestamp(spark):
    skewed_time = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 1000)
    points_df = spark.range(0, 60_000, 1, 16).withColumns(
        {"key": F.lit("hot"), "at": skewed_time}
    )
    intervals_df = spark.range(1000).select(
        F.lit("hot").alias("key"), F.col("id").alias("low"), F.col("id").alias("high")
    )
    with configured(spark, SKEW_JOIN_DISABLED_CONF):
        joined_df = interval_join(
            points_df,
            intervals_df,
            ["key"],
            *map(F.col, ["at", "low", "high"]),
            spread_by="id",
        )
        partition_sizes = Counter(
            collect_sorted(joined_df.select(F.spark_partition_id()))
        ).values()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 4 * median(
        partition_sizes
    )


@pytest.mark.parametrize(
    "value", ["CAST(repeat('x', 1000) AS BINARY)", "sequence(id, id + 500)"]
)
def test_binary_and_nested_columns_count_toward_broadcast_threshold(spark, value):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    lookup_df = spark.range(100).select("id", F.expr(value).alias("fact"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(1000), lookup_df, ["id"], "id")
    )


def test_covering_spans_are_capped_and_exclude_largest_gaps(spark):
    day_s = 24 * 3600
    ranges = [(2 * day_s * n * n, 2 * day_s * n * n + 60) for n in range(50)] + [
        (5, 90),
        (9, 1),
        (-(10**15), -5),
    ]
    spans = compute_covering_spans(
        create_df(spark, "low bigint, high bigint", ranges), F.col("low"), F.col("high")
    )
    assert len(spans) == MAX_SPANS and spans[1:] == ranges[19:50]
    assert spans[0] == (-62_135_596_800, ranges[18][1])


def test_tiebreakers_are_sorted_within_partitions_and_excluded_from_range_key(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        numbering,
        "pin",
        lambda df: plans.append(get_physical_plan(df)) or staging.pin(df),
    )
    rows = [(n % 3, at(n % 2), 0, f"note {99 - n}") for n in range(60)]
    input_df = create_df(
        spark, "window_id bigint, ts timestamp_ntz, id int, note string", rows
    ).repartition(5)
    assert collect_sorted(assign_offsets(input_df, "ts", ["id"])) == [
        (*row, n) for n, row in enumerate(sorted(rows))
    ]
    assert "note" not in re.search(r"rangepartitioning\(.*", plans[0])[0]


def test_top_row_per_key_takes_all_columns_from_same_row(spark):
    rows = [("k", 1, 9, "old"), ("k", 2, 0, "x"), ("k", 2, 1, None)]
    df = create_df(spark, "key string, a int, b int, note string", rows)
    assert collect_sorted(get_top_row_per_key(df, ["key"], ["a", "b"])) == [
        ("k", 2, 1, None)
    ]


def test_pin_materializes_once_in_shared_checkpoint_dir(spark):
    checkpointed_df = staging.pin(
        spark.range(50).select(F.expr("uuid()"), F.current_timestamp())
    )
    assert collect_sorted(checkpointed_df) == collect_sorted(checkpointed_df)
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_concurrent_action_does_not_cancel_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
