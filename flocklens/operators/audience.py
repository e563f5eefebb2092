"""Find groups and users similar to a seed group's audience."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.times import DateLike, moment
from flocklens.operators.growth import is_inside
from flocklens.operators.ordering import get_top_n, with_row_number
from flocklens.operators.overlap import compute_cross_overlap
from flocklens.operators.skew import balanced_join, anti_join, skew_join, semi_join
from flocklens.sources.scratch import IterationCheckpoint, materialize

SIMILAR_GROUPS = 50
MIN_OVERLAP = 2
# Number of users whose subscriptions are returned by one API call.
USERS_PER_CALL = 25


def seed_members(members: DataFrame, seed_group: int) -> DataFrame:
    """Return the distinct ``user_id`` values of the seed group."""
    return members.filter(F.col("group_id") == seed_group).select("user_id").distinct()


def group_subscriptions(
    subscriptions: DataFrame, except_group: int | None = None
) -> DataFrame:
    """Return ``group_id`` and ``user_id`` for group subscriptions, without deduplicating."""
    links = subscriptions.filter("is_group = 1").selectExpr(
        "subscribed_on AS group_id", "user_id"
    )
    return (
        links
        if except_group is None
        else links.filter(F.col("group_id") != except_group)
    )


def seed_interests(
    members: DataFrame, subscriptions: DataFrame, seed_group: int
) -> DataFrame:
    """Return the seed members' subscriptions to other groups, without deduplicating."""
    links = group_subscriptions(subscriptions, except_group=seed_group)
    return balanced_join(
        links, seed_members(members, seed_group), "user_id", "left_semi"
    )


def follows(subscriptions: DataFrame) -> DataFrame:
    """Return distinct follow edges from ``user_id`` to ``leader_id``, excluding self-follows."""
    user_follows = subscriptions.filter("is_group = 0 AND user_id <> subscribed_on")
    return user_follows.selectExpr("user_id", "subscribed_on AS leader_id").distinct()


def with_membership(
    df: DataFrame, members: DataFrame, user_col: str = "user_id"
) -> DataFrame:
    """Add an ``is_member`` flag for users in ``members``, which must be deduplicated."""
    flags = members.select(
        F.col("user_id").alias(user_col), F.lit(True).alias("is_member")
    )
    return skew_join(df, flags, user_col, "left", salts=1).fillna(False, ["is_member"])


def group_popularity(subscriptions: DataFrame) -> DataFrame:
    """Count each group's distinct known subscribers as ``users_with_grp``."""
    subscriber_count = F.count_distinct("user_id").alias("users_with_grp")
    return group_subscriptions(subscriptions).groupBy("group_id").agg(subscriber_count)


def top_groups(popularity: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most subscribed groups with their ``place``, breaking ties by lowest ID."""
    return get_top_n(popularity, n, [F.desc("users_with_grp"), "group_id"])


def _rank_by_affinity(
    overlaps: DataFrame,
    group_info: DataFrame,
    partition_cols: Sequence[str],
    top_n: int,
    min_overlap: int,
) -> DataFrame:
    """Rank groups by affinity ``k``, the overlap divided by the group's member count."""
    sizes = group_info.filter("members_count > 0").select("group_id", "members_count")
    candidates = skew_join(
        overlaps.filter(F.col("overlap") >= min_overlap), sizes, "group_id"
    )
    scored = candidates.withColumn("k", F.expr("overlap / members_count"))
    return get_top_n(
        scored, top_n, [F.desc("k"), F.desc("overlap"), "group_id"], partition_cols
    )


def extend_groups(
    members: DataFrame,
    subscriptions: DataFrame,
    group_info: DataFrame,
    seed_group: int,
    top_n: int = SIMILAR_GROUPS,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Return the groups with the highest fraction ``k`` of members shared with the seed group."""
    overlaps = (
        seed_interests(members, subscriptions, seed_group)
        .groupBy("group_id")
        .agg(F.count_distinct("user_id").alias("overlap"))
    )
    return _rank_by_affinity(overlaps, group_info, (), top_n, min_overlap)


def extend_groups_as_of(
    growth: DataFrame,
    subscriptions: DataFrame,
    group_info: DataFrame,
    seed_group: int,
    run_times: Sequence[DateLike],
    top_n: int = SIMILAR_GROUPS,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Compute ``extend_groups`` for the seed's members as of each ``run_time``, in one pass."""
    audiences = (
        growth.filter(F.col("group_id") == seed_group)
        .withColumn("run_time", F.explode(F.array(*map(moment, run_times))))
        .groupBy("user_id", "run_time")
        .agg(is_inside(F.col("run_time")).alias("is_inside"))
        .filter("is_inside")
    )
    links = group_subscriptions(subscriptions, except_group=seed_group)
    overlaps = (
        balanced_join(links, audiences, "user_id")
        .groupBy("run_time", "group_id")
        .agg(F.count_distinct("user_id").alias("overlap"))
    )
    return _rank_by_affinity(overlaps, group_info, ["run_time"], top_n, min_overlap)


def extend_all_groups(
    members: DataFrame,
    subscriptions: DataFrame,
    group_info: DataFrame,
    top_n: int = SIMILAR_GROUPS,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Compute ``extend_groups`` with each group in ``members`` as the seed (``base_group_id``)."""
    non_empty_groups = group_info.filter("members_count > 0")
    candidates = semi_join(
        group_subscriptions(subscriptions), non_empty_groups, ["group_id"]
    )
    overlaps = compute_cross_overlap(members, candidates, min_overlap).selectExpr(
        "group_a AS base_group_id", "group_b AS group_id", "shared AS overlap"
    )
    return _rank_by_affinity(
        overlaps, group_info, ["base_group_id"], top_n, min_overlap
    )


def latest_extended_groups(history: DataFrame) -> DataFrame:
    """Return each seed's latest run, with each group's ``previous_place`` from the prior run."""
    run_rank = F.dense_rank().over(
        Window.partitionBy("seed_group").orderBy(F.desc("run_time"))
    )
    last_two_runs = history.withColumn("age", run_rank).filter("age <= 2")
    previous_place = F.lead("place").over(
        Window.partitionBy("seed_group", "group_id").orderBy("age")
    )
    return (
        last_two_runs.withColumn("previous_place", previous_place)
        .filter("age = 1")
        .drop("age")
    )


def score_users(members: DataFrame, similar_groups: DataFrame) -> DataFrame:
    """Score each member of the similar groups by their maximum and total group affinity.

    Seed members are scored too because they include converted users, whom the campaign report
    needs to attribute to a source group.
    """
    memberships = skew_join(
        members, similar_groups.select("group_id", "k"), "group_id"
    ).distinct()
    user_scores = materialize(
        memberships.groupBy("user_id").agg(
            F.expr("min(struct(-k AS rank, group_id)).group_id AS best_group_id"),
            F.max("k").alias("best_k"),
            F.sum("k").alias("sum_k"),
        )
    )
    audience_sizes = user_scores.groupBy("best_group_id").agg(
        F.count("*").alias("best_cnt_users")
    )
    return skew_join(user_scores, audience_sizes, "best_group_id").select(
        "user_id", "best_group_id", "best_k", "best_cnt_users", "sum_k"
    )


def opinion_leaders(
    follow_edges: DataFrame, members: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the users with the most followers in ``members``, which must be deduplicated."""
    flagged_edges = with_membership(follow_edges, members)
    follower_counts = flagged_edges.groupBy("leader_id").agg(
        F.count("*").alias("followers"), F.count_if("is_member").alias("home_followers")
    )
    order_by = [F.desc("home_followers"), "leader_id"]
    leaders = materialize(
        get_top_n(follower_counts.filter("home_followers > 0"), top_n, order_by)
    )

    reversed_edges = follow_edges.selectExpr(
        "user_id AS leader_id", "leader_id AS user_id"
    )
    mutual_counts = (
        semi_join(flagged_edges.filter("is_member"), leaders, ["leader_id"])
        .join(
            semi_join(reversed_edges, leaders, ["leader_id"]),
            ["leader_id", "user_id"],
            "left_semi",
        )
        .groupBy("leader_id")
        .count()
    )
    report = with_membership(leaders, members, "leader_id").join(
        mutual_counts, "leader_id", "left"
    )
    return report.selectExpr(
        "leader_id",
        "followers",
        "home_followers",
        "home_followers / followers AS home_share",
        "coalesce(count, 0) AS mutual_home_followers",
        "is_member",
        "place",
    )


def greedy_group_cover(prospects: DataFrame, max_groups: int = 10) -> DataFrame:
    """Select groups by greedy maximum coverage, each adding the most users not yet covered.

    ``prospects`` must hold distinct (``group_id``, ``user_id``) pairs. Only the selected row of
    each iteration is collected to the driver.
    """
    prospects = materialize(prospects)
    gains = prospects.groupBy("group_id").count().selectExpr("*", "count AS gain")
    checkpoint = IterationCheckpoint()
    selected_ids = []
    report_rows = []
    total_reached = 0

    def get_users(group_ids: list[int]) -> DataFrame:
        return prospects.filter(F.col("group_id").isin(group_ids)).select("user_id")

    for pick_no in range(1, max_groups + 1):
        gains = checkpoint.advance(gains.filter("gain > 0"))
        best = gains.orderBy(F.desc("gain"), "group_id").first()
        if best is None:
            break
        total_reached += best.gain
        report_rows.append(
            (pick_no, best.group_id, best["count"], best.gain, total_reached)
        )
        # Only newly covered users can reduce another group's marginal gain.
        newly_covered = anti_join(
            get_users([best.group_id]), get_users(selected_ids), ["user_id"], salts=1
        )
        selected_ids.append(best.group_id)
        covered_links = balanced_join(prospects, newly_covered, "user_id", "left_semi")
        gains = (
            gains.union(covered_links.selectExpr("group_id", "0L", "-1L"))
            .groupBy("group_id")
            .agg(F.sum("count").alias("count"), F.sum("gain").alias("gain"))
        )
    schema = "pick_no int, group_id long, prospects long, newly_reached long, total_reached long"
    return prospects.sparkSession.createDataFrame(report_rows, schema)


def build_fetch_queue(
    users: DataFrame, subscriptions: DataFrame, fetches: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Queue the users whose subscriptions are unknown or were last fetched before ``cutoff``.

    ``fetches`` has ``user_id`` and ``run_time``. Stored subscriptions have no timestamp, so they
    mark a user as 'stale' rather than 'never_fetched', but never as fresh.
    """
    fetch_status = (
        users.selectExpr("user_id", "true AS is_wanted")
        .union(subscriptions.selectExpr("user_id", "false"))
        .unionByName(
            fetches.selectExpr("user_id", "false AS is_wanted", "run_time"), True
        )
        .groupBy("user_id")
        .agg(
            F.expr("if(bool_and(is_wanted), 'never_fetched', 'stale') AS status"),
            F.max("run_time").alias("last_fetched_dt"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
    )
    is_due = F.coalesce(F.col("last_fetched_dt") < moment(cutoff), F.lit(True))
    due_users = materialize(
        fetch_status.filter(F.col("is_wanted") & is_due).drop("is_wanted")
    )
    queue = with_row_number(
        due_users, ["status", "last_fetched_dt", "user_id"], "place"
    )
    return queue.withColumn("call_no", F.expr(f"(place - 1) div {USERS_PER_CALL}"))
