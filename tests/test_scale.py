"""Tests for distributed ordering, skew handling and physical query plans."""

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from flocklens.models import suspicious
from flocklens.operators import ordering
from flocklens.operators.merge import member_changes
from flocklens.operators.skew import (
    balanced_join,
    skew_join,
    tiled_pairs,
    with_hot_key_count,
)
from flocklens.operators.targets import parse_target_replies
from flocklens.plans import audience, stages, walls
from flocklens.sources.tables import open_tables
from tests.support import rows, sample_dir, group_into_sets


@pytest.fixture
def fixed_partitions(configure):
    """Disable AQE coalescing to keep all eight shuffle partitions, even for small inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df) -> float:
    sizes = [
        size for (size,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def test_row_numbering_distributes_hot_key_across_partitions(frame, fixed_partitions):
    rng = Random(1)
    pairs = [(rng.choice([1, 1, 1, 2, n]), n) for n in rng.sample(range(10**6), 2000)]
    groups = {
        key: sorted(values) for key, values in sorted(group_into_sets(pairs).items())
    }
    df = frame("key value", pairs)
    numbered_df = ordering.with_row_number(df, ["value"], "place", ["key"], size="n")
    assert max_partition_fraction(numbered_df) < 0.2
    assert rows(numbered_df) == [
        (key, value, row_number, len(values))
        for key, values in groups.items()
        for row_number, value in enumerate(values, 1)
    ]
    medians_df = ordering.compute_exact_median(df, "value", ["key"], "median")
    assert rows(medians_df) == [(key, median(values)) for key, values in groups.items()]


@pytest.mark.parametrize("n", [999, 1000])
def test_top_n_treats_null_key_as_a_group(frame, n):
    df = frame("key value", [(key, value) for key in (1, None) for value in (5, 6, 7)])
    ranked_rows = rows(ordering.get_top_n(df, n, ["value"], ["key"]))
    assert ranked_rows == [
        (key, value, value - 4) for key in (1, None) for value in (5, 6, 7)
    ]


def test_tied_rows_share_rank_and_running_total(frame, fixed_partitions):
    values = [n * n % 101 for n in range(300)]
    df = frame("value", [(value,) for value in values])
    assert rows(ordering.with_rank(df, [F.desc("value")], "rank")) == [
        (value, 1 + sum(other > value for other in values)) for value in sorted(values)
    ]
    assert rows(ordering.with_running_total(df, "value", ["value"], "total")) == [
        (value, sum(other for other in values if other <= value))
        for value in sorted(values)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [skew_join, balanced_join])
def test_salted_join_matches_unsalted_join(frame, as_if_large, join, how):
    skewed_df = frame(
        "key value", [(key, n % 50) for n, key in enumerate([1] * 200 + [2, 3, None])]
    )
    lookup_df = frame("key label", [(1, 10), (1, 11), (2, 20), (4, 40), (None, 0)])
    assert rows(join(skewed_df, lookup_df, "key", how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(
    spark, as_if_large, fixed_partitions
):
    skewed_df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    assert (
        max_partition_fraction(
            skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        )
        < 0.25
    )


def test_balanced_join_splits_hot_key_in_proportion_to_load(
    spark, as_if_large, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    assert (
        max_partition_fraction(
            balanced_join(skewed_df, spark.range(60_000).toDF("key"), "key")
        )
        < 0.05
    )


def test_large_target_set_does_not_shuffle_response_bodies(spark, as_if_large):
    responses_df = open_tables(spark, sample_dir("sf0.001"))["responses"]
    parsed_df = parse_target_replies(
        responses_df, "members", None, lambda: spark.range(5)
    )
    assert parsed_df.count() > 0 and "body" not in get_executed_plan(parsed_df)


def test_aqe_can_split_unsalted_hot_key(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 0) AS key", "id"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key", salts=1)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))
    )


def test_tiled_pairs_distributes_hot_key_across_partitions(spark, fixed_partitions):
    items_df = with_hot_key_count(spark.range(1000).withColumn("key", F.lit(1)), "key")
    pairs_df = tiled_pairs(items_df, "key", F.col("id"), F.lit(True), F.lit(True))
    assert pairs_df.distinct().count() == 1000 * 1000
    assert max_partition_fraction(pairs_df) < 0.25


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_account_activity_partition_count_scales_with_input_size(
    spark, table, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(suspicious, "_TOUCHES_PER_TASK", 10, raising=False)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    subscriptions_df = table(
        "subscriptions", [(7, 1, n // 2) for n in range(10 * num_tasks - 2)]
    )
    empty_dfs = table("group_growth", []), table("reactions", [])
    activity_df = suspicious.account_activity(subscriptions_df, *empty_dfs)
    first_shuffle = get_executed_plan(activity_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert f", {num_tasks}), REPARTITION_BY_NUM" in first_shuffle
    assert "HashAggregate" not in first_shuffle
    assert rows(activity_df) == [(7, 5 * num_tasks - 1, 0, 0, 0, 0)]


def test_body_is_parsed_once_and_method_filter_is_pushed_down(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(stages.recent_posts(spark, sample_dir("sf0.001")))
    assert plan.count("from_json") == 1
    assert "EqualTo(method,wall)" in plan


def test_similar_groups_uses_predicate_pushdown_and_column_pruning(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(audience.find_similar_groups(spark, sample_dir("sf0.001")))
    for pushed_filter in (
        "EqualTo(is_group,1)",
        "EqualTo(group_id,1)",
        "GreaterThan(members_count,0)",
    ):
        assert pushed_filter in plan
    assert "screen_name" not in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "report", [walls.latest_owner_posts, walls.top_posts, walls.top_fans]
)
def test_wall_ranking_applies_window_group_limit_before_shuffle(
    spark, as_if_large, report
):
    plan = get_executed_plan(report(spark, sample_dir("sf0.001")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_small_scope_filters_members_before_shuffle(spark, frame):
    members_df = open_tables(spark, sample_dir("sf0.001"))["group_members"]
    scope_df = frame("group_id run_time", [(1, 0)])
    plan = get_executed_plan(
        member_changes(members_df, frame("group_id user_id", [(1, 1)]), scope_df)
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
