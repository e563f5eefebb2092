"""Audience analysis and expansion reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens import HOME_GROUP_ID
from flocklens.functions.times import DateLike, moment
from flocklens.operators import audience, walls
from flocklens.operators.bundles import find_frequent_itemsets
from flocklens.operators.flatten import extract_subscription_sections
from flocklens.operators.overlap import compute_group_overlap
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import balanced_join, semi_join
from flocklens.operators.targets import monitored_groups
from flocklens.sources.outputs import save
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.sources.tables import open_tables
from flocklens.sources.text import exclude_listed_users, write_id_list


def get_top_groups(spark: SparkSession, data_dir: str, *, n: int = 20_000) -> DataFrame:
    """Rank groups by known subscriber count to prioritize metadata fetches."""
    tables = open_tables(spark, data_dir)
    ranked = audience.top_groups(audience.group_popularity(tables["subscriptions"]), n)
    return ranked.join(tables["group_info"], "group_id", "left").selectExpr(
        "group_id", "users_with_grp", "bigint(place) AS place", "members_count"
    )


def find_similar_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    keep: int = audience.SIMILAR_GROUPS,
    min_overlap: int = audience.MIN_OVERLAP,
    excluded_ids: str | None = None,
) -> DataFrame:
    """Find the groups in which the home group's members make up the largest share, ``k``.

    Users in the ``excluded_ids`` list are not counted as members.
    """
    tables = open_tables(spark, data_dir)
    members = exclude_listed_users(tables["group_members"], excluded_ids)
    inputs = members, tables["subscriptions"], tables["group_info"]
    return audience.extend_groups(*inputs, home_group, keep, min_overlap)


def record_similar_group_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[DateLike] = ("2024-02-01", "2024-03-01", "2024-04-01"),
    home_group: int = HOME_GROUP_ID,
    state_dir: str | None = None,
) -> DataFrame:
    """Record the similar groups as of each run time, and return the latest stored run.

    History is stored in ``similar_group_runs``; a rerun replaces only its own rows. The result
    includes each group's rank in the previous run.
    """

    def upsert_runs(txn: StateTransaction) -> None:
        seed_col = F.lit(home_group).cast("bigint").alias("seed_group")
        run_time_col = F.explode(F.array(*map(moment, run_times))).alias("run_time")
        inputs = txn["group_growth"], txn["subscriptions"], txn["group_info"]
        similar_groups = audience.extend_groups_as_of(
            *inputs, home_group, run_times
        ).select("*", seed_col)
        txn.replace_keys(
            "similar_group_runs",
            similar_groups,
            spark.range(1).select(seed_col, run_time_col),
        )

    store = StateFolder(spark, state_dir, data_dir)
    txn = store.apply("similar", {"record": upsert_runs}, (home_group, run_times))
    history = txn["similar_group_runs"].filter(F.col("seed_group") == home_group)
    latest = audience.latest_extended_groups(history)
    return latest.select("group_id", "run_time", "k", "place", "previous_place")


def score_users(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    excluded_ids: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the stored members of the similar groups as prospects, and write ``user_scores``."""
    out_dir = out_dir or new_scratch_path(spark, "scores")
    similar_groups = find_similar_groups(
        spark, data_dir, home_group=home_group, excluded_ids=excluded_ids
    )
    members = exclude_listed_users(
        open_tables(spark, data_dir)["group_members"], excluded_ids
    )
    return save(
        audience.score_users(members, materialize(similar_groups)),
        f"{out_dir}/user_scores",
    )


def find_similar_groups_for_all(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = audience.SIMILAR_GROUPS,
    min_overlap: int = audience.MIN_OVERLAP,
) -> DataFrame:
    """Find the most similar groups for every monitored group in one run."""
    tables = open_tables(spark, data_dir)
    monitored = monitored_groups(tables["monitored_groups"])
    base_members = semi_join(tables["group_members"], monitored, ["group_id"])
    inputs = base_members, tables["subscriptions"], tables["group_info"]
    similar_groups = audience.extend_all_groups(*inputs, keep, min_overlap)
    return similar_groups.select("base_group_id", "group_id", "overlap", "k", "place")


def compute_audience_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 2
) -> DataFrame:
    """Compute the exact number of shared members for each pair of scanned groups."""
    return compute_group_overlap(
        open_tables(spark, data_dir)["group_members"], min_shared
    )


def find_frequent_group_itemsets(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Find the sets of two to four groups that the home group's members often follow together."""
    tables = open_tables(spark, data_dir)
    inputs = tables["group_members"], tables["subscriptions"]
    return find_frequent_itemsets(audience.seed_interests(*inputs, home_group))


def engaged_non_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-members who like or repost a group's posts."""
    tables = open_tables(spark, data_dir)
    return walls.find_engaged_non_members(tables["reactions"], tables["group_members"])


def find_opinion_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    keep: int = 100,
) -> DataFrame:
    """Find the personal pages most followed by the home group's members."""
    tables = open_tables(spark, data_dir)
    members = audience.seed_members(tables["group_members"], home_group)
    return audience.opinion_leaders(
        audience.follows(tables["subscriptions"]), members, keep
    )


def compute_greedy_group_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    picks: int = 10,
) -> DataFrame:
    """Select groups to advertise in by greedy maximum coverage of users outside the home group."""
    members = open_tables(spark, data_dir)["group_members"]
    home_members = audience.seed_members(members, home_group)
    prospects = balanced_join(
        materialize(members.distinct()), home_members, "user_id", "left_anti"
    )
    return audience.greedy_group_cover(prospects, picks)


def find_unfetched_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    cutoff: DateLike = "2024-04-05",
    out_dir: str | None = None,
) -> DataFrame:
    """List the members whose subscriptions were never fetched or are stale, in priority order.

    Writes their ids in that order to ``work_list`` under ``out_dir`` for the fetcher.
    """
    out_dir = out_dir or new_scratch_path(spark, "unfetched")
    tables = open_tables(spark, data_dir)
    members = audience.seed_members(tables["group_members"], home_group)
    fetches = extract_subscription_sections(
        parse_replies(tables["responses"], "subscriptions")
    )
    queue = audience.build_fetch_queue(
        members, tables["subscriptions"], fetches, cutoff
    )
    write_id_list(queue, f"{out_dir}/work_list", order_by=["place"])
    return queue
