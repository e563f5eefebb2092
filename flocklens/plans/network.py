"""Graph reports on user follows and group subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens import HOME_GROUP_ID
from flocklens.operators import communities, graph
from flocklens.operators.audience import (
    follows,
    group_subscriptions,
    seed_members,
    with_membership,
)
from flocklens.operators.overlap import compute_group_overlap
from flocklens.operators.skew import skew_join
from flocklens.sources.outputs import report_metrics
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.tables import open_tables


def compute_follower_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank in the follow graph to identify influencers to target first."""
    ranks = graph.compute_page_rank(
        follows(open_tables(spark, data_dir)["subscriptions"])
    )
    return ranks.toDF("user_id", "followers", "influence")


def find_follow_components(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Find the follow graph's connected components and count the home group's members in each."""
    tables = open_tables(spark, data_dir)
    labels = graph.find_connected_components(follows(tables["subscriptions"]))
    users = materialize(labels.withColumnRenamed("node", "user_id"))
    component_stats = (
        with_membership(users, seed_members(tables["group_members"], home_group))
        .groupBy("component")
        .agg(
            F.min("user_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.count_if("is_member").alias("home_members"),
        )
    )
    return skew_join(users, component_stats, "component").drop("component")


def compute_word_of_mouth_distance(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Compute each reachable user's follow-graph distance from the nearest home group member."""
    tables = open_tables(spark, data_dir)
    members = seed_members(tables["group_members"], home_group)
    distances = graph.find_nearest_sources(follows(tables["subscriptions"]), members)
    return distances.toDF("user_id", "hops", "nearest_member_id")


def rank_groups_by_random_walk(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Rank groups by random walk probability from home group members, capturing indirect links."""
    tables = open_tables(spark, data_dir)
    edges = group_subscriptions(
        tables["subscriptions"], except_group=home_group
    ).distinct()
    edges = with_membership(edges, seed_members(tables["group_members"], home_group))
    return graph.compute_random_walk_probabilities(
        edges.withColumnRenamed("is_member", "is_start")
    )


def find_group_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = 3,
    min_jaccard: float = 0.05,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect communities of groups with overlapping audiences, labelled by their lowest group id.

    Two groups share an edge, weighted by Jaccard similarity, if they meet both thresholds. The
    resulting modularity is logged and written to ``quality.json`` under ``out_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "communities")
    subscriptions = group_subscriptions(open_tables(spark, data_dir)["subscriptions"])
    overlaps = compute_group_overlap(subscriptions, min_shared, min_jaccard)
    edges = materialize(
        overlaps.selectExpr("group_a AS a", "group_b AS b", "jaccard AS weight")
    )
    labels = materialize(communities.find_communities(edges))
    report_metrics(
        spark, {"modularity": communities.modularity(edges, labels)}, out_dir
    )
    community_stats = labels.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(labels, community_stats, "community").selectExpr(
        "node AS group_id", "community_id", "community_size"
    )
