"""Transformations and metrics for wall posts, likes and reposts.

The data can be heavily skewed toward one wall. Rows are therefore aggregated per post or per user
first, and per-wall rankings take a local top N in each task before merging the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.columns import total
from flocklens.functions.ids import post_wall_id, reaction_wall_id
from flocklens.functions.times import days, seconds_between, week_start
from flocklens.operators.graph import find_roots
from flocklens.operators.growth import first_scans, build_membership_intervals
from flocklens.operators.ordering import get_top_n
from flocklens.operators.skew import balanced_join, skew_join, semi_join
from flocklens.schemas import MEMBERSHIP_KEY, POST_KEY, REACTION_KEY
from flocklens.sources.scratch import materialize

WALL_POST_KEY = ["wall_id", "post_id"]
_TARGET_KEY = ["target_id", "is_target_a_user", "target_post_id"]


def dedupe_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of signed ``wall_id``, ``post_id`` and the given columns."""
    return posts.select(post_wall_id(), "post_id", *columns).distinct()


def union_reactions(reposts: DataFrame, likes: DataFrame) -> DataFrame:
    """Union reposts and likes. An actor who both liked and reposted a post has two rows."""
    return reposts.unionByName(likes)


def dedupe_reactions(reactions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate reactions by the reaction key and any ``per`` columns."""
    return reactions.select(*per, *REACTION_KEY).distinct()


def filter_reactions_by_posts(
    reactions: DataFrame, posts: DataFrame, same: Sequence[str] = ()
) -> DataFrame:
    """Return the reactions or reaction lists that match a post on its key and ``same`` columns."""
    join_keys = [*_TARGET_KEY, *same]
    return semi_join(
        reactions, posts.select(*POST_KEY, *same).toDF(*join_keys), join_keys, salts=1
    )


def _count_by_kind(likes_alias: str, reposts_alias: str) -> list[Column]:
    is_like = F.col("is_like")
    return [
        F.count_if(is_like == 1).alias(likes_alias),
        F.count_if(is_like == 0).alias(reposts_alias),
    ]


def with_reaction_counts(
    posts: DataFrame, reactions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add stored reaction counts as ``like_rows`` and ``repost_rows``. Posts must be distinct."""
    counts = reactions.groupBy(*_TARGET_KEY).agg(
        *_count_by_kind("like_rows", "repost_rows")
    )
    counts = counts.withColumnsRenamed(dict(zip(_TARGET_KEY, POST_KEY, strict=True)))
    return posts.join(counts, POST_KEY, how).fillna(0, ["like_rows", "repost_rows"])


def compute_wall_totals(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Total the posts, like counters and stored reactions for each wall in either table."""
    stored_posts = posts.selectExpr(*POST_KEY, "likes", "1 AS is_stored").distinct()
    return (
        with_reaction_counts(stored_posts, reactions, "full")
        .groupBy(post_wall_id())
        .agg(
            F.count("is_stored").alias("post_count"),
            total("likes").alias("like_counter_sum"),
            F.sum("like_rows").alias("like_rows"),
            F.sum("repost_rows").alias("repost_rows"),
        )
    )


def reconcile_post_counters(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return posts whose counters and stored reactions differ, with the reason in ``problem``."""
    stored_posts = posts.selectExpr(
        *POST_KEY, "likes", "reposts", "1 AS is_stored"
    ).distinct()
    problem = (
        F.when(F.col("is_stored").isNull(), "no_post")
        .when(F.expr("likes IS NULL OR reposts IS NULL"), "no_counter")
        .when(F.expr("likes <> like_rows OR reposts <> repost_rows"), "mismatch")
    )
    count_cols = ["likes", "reposts", "like_rows", "repost_rows"]
    return (
        with_reaction_counts(stored_posts, reactions, "full")
        .select(post_wall_id(), "post_id", *count_cols, problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def get_latest_owner_posts(posts: DataFrame, n: int = 100) -> DataFrame:
    """Return each wall's latest ``n`` posts by its owner, with a 1-based ``recency`` rank."""
    owner_posts = posts.filter(F.col("author_id") == post_wall_id())
    deduped = dedupe_posts(owner_posts, "posted_dt_precise", "likes")
    order_by = [F.desc("posted_dt_precise"), F.desc("post_id")]
    latest_posts = get_top_n(deduped, n, order_by, ["wall_id"], "recency")
    return latest_posts.select(*WALL_POST_KEY, "recency", "posted_dt_precise", "likes")


def compute_wall_engagement(posts: DataFrame) -> DataFrame:
    """Roll up counters by wall and week, by wall and overall. Rates use only posts with views."""
    counter_cols = ["likes", "reposts", "comments"]
    deduped = dedupe_posts(posts, "posted_dt_precise", "views", *counter_cols).fillna(
        0, counter_cols
    )
    return (
        deduped.withColumn("week_start", week_start("posted_dt_precise"))
        .rollup("wall_id", "week_start")
        .agg(
            F.count("*").alias("post_count"),
            *(F.sum(name).alias(name) for name in counter_cols),
            F.expr("sum(greatest(views, 0)) AS views"),
            F.expr("sum(if(views > 0, likes + reposts + comments, 0)) AS engagement"),
        )
        .withColumn("engagement_rate", F.try_divide("engagement", "views"))
        .drop("engagement")
    )


def get_top_posts(posts: DataFrame, reactions: DataFrame, n: int = 10) -> DataFrame:
    """Return each wall's top ``n`` stored posts by distinct accounts that liked or reposted."""
    actor_counts = (
        reactions.groupBy(*_TARGET_KEY, "actor_id", "is_actor_a_user")
        .agg(F.expr("min(is_like) <> max(is_like) AS did_both"))
        .groupBy(reaction_wall_id(), F.col("target_post_id").alias("post_id"))
        .agg(
            F.count("*").alias("actor_count"),
            F.count_if("did_both").alias("both_count"),
        )
    )
    post_stats = actor_counts.join(
        dedupe_posts(posts, "posted_dt_precise", "views"), WALL_POST_KEY
    )
    order_by = [F.desc("actor_count"), F.desc("posted_dt_precise"), F.desc("post_id")]
    return get_top_n(post_stats, n, order_by, ["wall_id"]).selectExpr(
        *WALL_POST_KEY,
        "place",
        "posted_dt_precise",
        "actor_count",
        "both_count",
        "if(views > 0, actor_count / views, NULL) AS actors_per_view",
    )


def compute_posting_hour_performance(posts: DataFrame) -> DataFrame:
    """Compute mean and median likes per wall and hour of day, and rank the hours by median."""
    wall_window = Window.partitionBy("wall_id")
    wall_mean = F.sum("likes").over(wall_window) / F.sum("post_count").over(wall_window)
    # Compute the median from a histogram, which stays small: n distinct like counts require about
    # n * n / 2 likes in total.
    return (
        dedupe_posts(posts.filter("likes IS NOT NULL"), "posted_dt_precise", "likes")
        .groupBy("wall_id", F.hour("posted_dt_precise").alias("post_hour"), "likes")
        .count()
        .groupBy("wall_id", "post_hour")
        .agg(
            F.sum("count").alias("post_count"),
            F.expr("sum(likes * count) / sum(count) AS mean_likes"),
            F.expr("percentile(likes, 0.5, count) AS median_likes"),
            F.expr("sum(likes * count) AS likes"),
        )
        .withColumn("lift", F.try_divide("mean_likes", wall_mean))
        .withColumn(
            "place",
            F.row_number().over(
                wall_window.orderBy(F.desc("median_likes"), "post_hour")
            ),
        )
        .drop("likes")
    )


def top_fans(reactions: DataFrame, n: int = 20) -> DataFrame:
    """Return each wall's ``n`` most active users, with their longest streak of active weeks."""
    user_activity = (
        reactions.filter("is_actor_a_user = 1")
        .groupBy(reaction_wall_id(), F.col("actor_id").alias("user_id"))
        .agg(
            *_count_by_kind("like_count", "repost_count"),
            F.collect_set(F.unix_date(week_start("first_seen_dt"))).alias("mondays"),
        )
    )
    order_by = [
        F.expr("like_count + repost_count").desc(),
        F.desc("repost_count"),
        "user_id",
    ]
    # Gaps and islands: for sorted Mondays, day - 7 * position is constant within a streak.
    streak_ids = F.expr(
        "transform(sort_array(mondays), (day, position) -> day - 7 * position)"
    )
    longest_streak_sql = "array_max(transform(array_distinct(runs), run -> size(filter(runs, r -> r = run))))"
    return (
        get_top_n(user_activity, n, order_by, ["wall_id"])
        .withColumn("runs", streak_ids)
        .selectExpr(
            "wall_id",
            "user_id",
            "place",
            "like_count",
            "repost_count",
            f"coalesce({longest_streak_sql}, 0) AS longest_streak_weeks",
        )
    )


def _get_group_wall_reactions(reactions: DataFrame) -> DataFrame:
    return reactions.filter("is_actor_a_user = 1 AND is_target_a_user = 0").selectExpr(
        "target_id AS group_id",
        "actor_id AS user_id",
        "target_post_id AS post_id",
        "is_like",
        "first_seen_dt",
    )


def find_engaged_non_members(reactions: DataFrame, members: DataFrame) -> DataFrame:
    """Find non-members who reacted on a group's wall, for groups with membership data."""
    engaged_users = (
        _get_group_wall_reactions(reactions)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            *_count_by_kind("like_count", "repost_count"),
            F.count_distinct("post_id").alias("post_count"),
            F.max("first_seen_dt").alias("last_seen_dt"),
        )
    )
    non_members = engaged_users.join(members.distinct(), MEMBERSHIP_KEY, "left_anti")
    return semi_join(non_members, members.select("group_id").distinct(), ["group_id"])


def compute_member_reaction_share(
    reactions: DataFrame, growth: DataFrame, conversion_days: int = 7
) -> DataFrame:
    """Count member and non-member reactions per group post, and the non-members who then joined.

    Reactions before a group's first scan are excluded because membership at that time is unknown.
    """
    with_first_scan = skew_join(
        _get_group_wall_reactions(reactions).drop("is_like"),
        first_scans(growth),
        "group_id",
    )
    eligible_reactions = with_first_scan.filter("first_seen_dt >= first_scan_dt")
    # Each reaction matches exactly one interval, which is all null for users missing from the log.
    in_interval = "(since > first_seen_dt OR until <= first_seen_dt) IS NOT TRUE"
    is_converted = ~F.col("inside") & (
        F.col("next_enter") <= F.col("first_seen_dt") + days(conversion_days)
    )
    return (
        skew_join(
            eligible_reactions,
            build_membership_intervals(growth),
            MEMBERSHIP_KEY,
            "left",
            salts=1,
        )
        .filter(in_interval)
        .groupBy("group_id", "post_id")
        .agg(
            F.expr("count_if(inside) AS by_members"),
            F.expr("count_if(inside IS NOT TRUE) AS by_outsiders"),
            F.expr("count_if(inside) / count(*) AS member_share"),
            F.count_distinct(F.when(is_converted, F.col("user_id"))).alias(
                "outsiders_joined"
            ),
        )
    )


def _get_reposts(posts: DataFrame, *columns: str) -> DataFrame:
    renames = {
        "repost_from_source_id_signed": "origin_wall_id",
        "repost_from_post_id": "origin_id",
    }
    reposts = posts.filter("repost_from_source_id_signed <> 0").withColumnsRenamed(
        renames
    )
    return dedupe_posts(reposts, *renames.values(), *columns)


def summarize_repost_sources(posts: DataFrame) -> DataFrame:
    """Compute the repost count, total likes and mean lag for each wall and source wall."""
    originals = dedupe_posts(posts, "posted_dt_precise").toDF(
        "origin_wall_id", "origin_id", "origin_dt"
    )
    reposts = materialize(_get_reposts(posts, "posted_dt_precise", "likes"))
    total_lag_hours = (
        F.sum(seconds_between("origin_dt", "posted_dt_precise")).cast("double") / 3600
    )
    return (
        balanced_join(reposts, originals, ["origin_wall_id", "origin_id"], "left")
        .groupBy("wall_id", "origin_wall_id")
        .agg(
            F.count("*").alias("copy_count"),
            total("likes").alias("copy_likes"),
            F.count("origin_dt").alias("known_origins"),
            F.try_divide(total_lag_hours, F.count("origin_dt")).alias("mean_lag_hours"),
        )
    )


def trace_repost_cascades(posts: DataFrame) -> DataFrame:
    """Return each post's root post, depth and repost cascade size.

    A post whose repost chain leads into a cycle has no root and gets nulls.
    """
    node = F.struct(*WALL_POST_KEY).alias("node")
    parent = F.expr("struct(origin_wall_id AS wall_id, origin_id AS post_id) AS parent")
    roots = find_roots(_get_reposts(posts).select(node, parent)).withColumn(
        "is_copy", F.lit(True)
    )
    posts_with_roots = materialize(
        dedupe_posts(posts)
        .select(node)
        .join(roots, "node", "left")
        .selectExpr(
            "node.*",
            "if(is_copy, root, node) AS root",
            "if(is_copy, depth, 0) AS depth",
        )
    )
    cascades = posts_with_roots.groupBy("root").agg(
        F.expr("min(depth) = 0 AS root_known"), F.count("*").alias("cascade_size")
    )
    return balanced_join(posts_with_roots, cascades, "root", "left").selectExpr(
        *WALL_POST_KEY,
        "root.wall_id AS root_wall_id",
        "root.post_id AS root_post_id",
        "root_known",
        "int(depth) AS depth",
        "cascade_size",
    )
