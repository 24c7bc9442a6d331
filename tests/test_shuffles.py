"""Check how many times source rows are shuffled when broadcast joins are unavailable."""

from pyspark.sql import functions as F

from tablefeed.functions.digests import summable_digest, message_digest
from tablefeed.functions.json_rows import encode_row
from tablefeed.operators.ledger import CONSUMER_KEY
from tablefeed.operators.messages import WINDOW_COLUMNS
from tablefeed.operators.verified import verified_replay
from tablefeed.plans import joins
from tablefeed.plans.joins import interval_join
from tests.support import configured, collect_sorted

BROADCAST_DISABLED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_column_shuffles(df, column):
    """Count the shuffle exchanges in the physical plan that include the given column."""

    def count_exchanges(plan):
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_exchanges(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


def test_verified_replay_shuffles_rows_once(spark):
    window_id = F.floor(F.col("id") / 2)
    columns = dict.fromkeys(CONSUMER_KEY, F.lit("a")) | dict.fromkeys(
        WINDOW_COLUMNS, window_id
    )
    source_df = spark.range(60).withColumns(
        {**columns, "row_id": F.col("id"), "row": F.struct("id")}
    )
    sent_df = source_df.withColumns(
        {
            "row_offset": F.col("id"),
            "row_digest": message_digest(encode_row(F.col("row"))),
        }
    )
    ledger_df = sent_df.groupBy(*CONSUMER_KEY, *WINDOW_COLUMNS).agg(
        (F.min("id") - 1).alias("start_offset"),
        F.max("id").alias("end_offset"),
        F.sum(summable_digest()).alias("digest"),
    )
    ranges_df = source_df.where("id IN (2, 40)").select(
        *CONSUMER_KEY, F.col("id").alias("after"), (F.col("id") + 4).alias("until")
    )
    with configured(spark, BROADCAST_DISABLED_CONF):
        messages_df, mismatches_df = verified_replay(
            ranges_df,
            ledger_df,
            sent_df.limit(0),
            lambda windows: source_df,
            ["row_id"],
        )
        assert collect_sorted(messages_df, "row_offset", "row_id") == [
            (n, n) for n in (3, 4, 5, 6, 41, 42, 43, 44)
        ]
        assert mismatches_df.isEmpty()
        assert count_column_shuffles(messages_df, "row") == 1


def test_interval_join_shuffles_points_once_for_equal_width_intervals(spark):
    points_df = spark.range(40).selectExpr(
        "id % 4 AS key", "id", "string(id) AS payload"
    )
    intervals_df = spark.range(3).selectExpr(
        "id AS key", "10 * id AS low", "10 * id + 12 AS high"
    )
    with configured(spark, BROADCAST_DISABLED_CONF):
        joined_df = interval_join(
            points_df,
            intervals_df,
            ["key"],
            F.col("id"),
            F.col("low"),
            F.col("high"),
            "id",
        )
        assert collect_sorted(joined_df, "id") == [
            (n,) for n in (0, 4, 8, 12, 13, 17, 21, 22, 26, 30)
        ]
        assert count_column_shuffles(joined_df, "payload") == 1


def test_most_intervals_are_materialized_and_shuffled_once(spark, monkeypatch):
    row_counts, original_measured = [], joins.measured

    def record_row_count(df):
        row_counts.append(df.count())
        return original_measured(df)

    monkeypatch.setattr(joins, "measured", record_row_count)
    points_df = spark.range(101).selectExpr("0 AS key", "7200 * id AS id")
    intervals_df = spark.range(100).selectExpr(
        "0 AS key", "7200 * id AS low", "7200 * (id + 1) AS high"
    )
    joined_df = interval_join(
        points_df, intervals_df, ["key"], F.col("id"), F.col("low"), F.col("high"), "id"
    )
    assert collect_sorted(joined_df, "low", "id") == [
        (7200 * n, 7200 * (n + end)) for n in range(100) for end in (0, 1)
    ]
    assert max(row_counts) < 150
