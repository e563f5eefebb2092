"""Check the per-task memory requirements of wall table rewrites by inspecting executed plans."""

import re
from operator import methodcaller

from flocklens.operators.skew import (
    repartition_for_aggregation,
    hint_hash_join_if_small,
)
from flocklens.schemas import REACTION_LIST_KEY
from flocklens.sources import state
from flocklens.sources.scratch import materialize
from flocklens.sources.state import StateFolder
from flocklens.streaming import walls
from tests.support import Answers, at, item, page, rows, write_tables
from tests.test_streaming import StreamHarness


def get_last_write_operators(spark, table):
    """Return the physical plan operators of the latest write to a table, in top-down order."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    plan = next(p for p in plans if re.search(rf"Arguments: file:\S*/{table}-\w+,", p))
    return re.findall(r"(\w+)[\w ]* \(\d+\)", plan.split("== Initial Plan ==")[0])


def test_wall_stream_avoids_sorting_buckets_and_aggregating_whole_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "BUCKET_UNIT_BYTES", 10)
    null_key_rows = [(1, 4, 1, None, 9, 0, None), *[(1, None, 1, 2, 9, 0, None)] * 2]
    rescanned_rows = [(1, 4, 1, 1, 9, 0, at("03-31")), (1, None, 1, 1, 9, 0, None)]
    rescanned_rows += [(1, 5, 1, 1, 9, 0, None)] * 2
    harness = StreamHarness(
        spark,
        tmp_path,
        walls.stream_wall_updates,
        reactions=null_key_rows + rescanned_rows,
    )
    responses = Answers()
    responses.wall(1, -1, [item(9, "03-31")])
    responses.reactions(1, -1, "likes", [page(9, [5, 6, 6, None])])
    tables = harness.land(responses=responses)

    refreshed_rows = [(1, 5, 1, 1, 9, 0, None), (1, 6, 1, 1, 9, 0, at("04-01 03:00"))]
    assert rows(tables["reactions"]) == [
        null_key_rows[0],
        *refreshed_rows,
        *null_key_rows[1:],
    ]
    assert tables.locations["reactions"].buckets > 1
    operators = get_last_write_operators(spark, "reactions")
    assert "Sort" not in operators and "HashAggregate Union" not in " ".join(operators)
    assert "HashAggregate" in operators
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_replacing_few_reaction_lists_uses_hash_join_without_sort(
    spark, tmp_path, as_if_large
):
    store = StateFolder(spark, str(tmp_path / "state"), write_tables(tmp_path / "in"))
    likes_df = spark.range(100_000).selectExpr(
        "1 AS is_like",
        "xxhash64(id) AS actor_id",
        "1 AS is_actor_a_user",
        "id % 100 AS target_id",
        "9L AS target_post_id",
        "0 AS is_target_a_user",
        "cast(NULL AS timestamp_ntz) AS first_seen_dt",
    )
    for updates_df in likes_df, materialize(likes_df.limit(1)):
        keys_df = updates_df.select(*REACTION_LIST_KEY)
        run = store.apply(
            "job",
            {"step": methodcaller("replace_keys", "reactions", updates_df, keys_df)},
        )
    operators = get_last_write_operators(spark, "reactions")
    assert "ShuffledHashJoin" in operators and "Sort" not in operators
    assert run["reactions"].count() == 100_000 - 999

    matched_df = run.lookup("reactions", keys_df)
    assert rows(matched_df) == rows(updates_df)
    assert "Sort" not in matched_df._jdf.queryExecution().executedPlan().toString()
    all_keys_df = run["reactions"].select(*REACTION_LIST_KEY)
    assert hint_hash_join_if_small(run["reactions"], all_keys_df) is all_keys_df


def test_aggregation_partition_count_scales_with_file_size(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    dfs = (
        materialize(spark.range(n).selectExpr("xxhash64(id) AS id"))
        for n in (0, 100_000)
    )
    num_partitions_empty, num_partitions_large = (
        repartition_for_aggregation(df, ["id"]).rdd.getNumPartitions() for df in dfs
    )
    assert num_partitions_empty == 1 and num_partitions_large >= 12
