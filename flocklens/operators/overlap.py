"""Exact shared-user counts for all pairs of groups that meet an overlap threshold.

Candidate pairs are generated from shared users, so disjoint groups are never compared. The risk is
a high-degree user, who produces a number of pairs quadratic in their group count. Prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this with no false negatives: if a pair must share
``t`` users, each group can defer its ``t - 1`` highest-degree users, and every qualifying pair is
still generated through another user. Deferred users are then looked up for the candidate pairs.
The remaining pair generation runs in bounded tiles, with identical memberships processed once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.skew import skew_join, tiled_pairs, with_hot_key_count
from flocklens.sources.scratch import materialize

_GROUP = ["side", "group_id"]
# Floating-point tolerance, so a product such as 0.05 * 60 cannot exceed its exact integer value.
_SLACK = 1e-9


def compute_group_overlap(
    links: DataFrame, min_shared: int, min_jaccard: float = 0.0, min_share: float = 0.0
) -> DataFrame:
    """Find overlapping pairs ``group_a`` < ``group_b`` from (``group_id``, ``user_id``) rows.

    A pair must share at least ``min_shared`` users, ``min_jaccard`` of its union and ``min_share``
    of the larger group. Returns ``shared``, ``size_a``, ``size_b`` and ``jaccard``. Input rows are
    deduplicated.
    """
    tagged_links = links.selectExpr("0 AS side", "group_id", "user_id")
    return _compute_overlaps(
        tagged_links,
        0,
        F.col("left") < F.col("right"),
        min_shared,
        min_jaccard,
        min_share,
    )


def compute_cross_overlap(
    left: DataFrame, right: DataFrame, min_shared: int
) -> DataFrame:
    """Like ``compute_group_overlap``, with ``group_a`` from ``left``, ``group_b`` from ``right``."""
    tagged_links = left.selectExpr("0 AS side", "group_id", "user_id").union(
        right.selectExpr("1 AS side", "group_id", "user_id")
    )
    return _compute_overlaps(
        tagged_links, 1, F.col("left") != F.col("right"), min_shared, 0.0, 0.0
    )


def _compute_overlaps(
    links: DataFrame,
    side_b: int,
    pair_filter: Column,
    min_shared: int,
    min_jaccard: float,
    min_share: float,
) -> DataFrame:
    links = materialize(with_hot_key_count(links.distinct(), "user_id"))
    group_stats = materialize(
        _compute_degree_limits(links, min_shared, max(min_jaccard, min_share))
    )
    hot_links = skew_join(
        links.filter("load > 0"), group_stats.select(*_GROUP, "max_load"), _GROUP
    )
    prefix_links = links.filter("load = 0").unionByName(
        hot_links.filter("load <= max_load").drop("max_load")
    )

    side_filters = F.col("side") == 0, F.col("side") == side_b
    pairs = (
        tiled_pairs(prefix_links, "user_id", F.col("group_id"), *side_filters)
        .filter(pair_filter)
        .groupBy(F.col("left").alias("group_a"), F.col("right").alias("group_b"))
        .agg(F.sum("copies").alias("shared"))
    )
    # If each group defers at most one user, join that user in along with the group statistics.
    defers_at_most_one = min_shared <= 2 and not max(min_jaccard, min_share)
    stat_cols = ["size", "max_load", "held_back"] + ["held_user"] * defers_at_most_one
    degree_limits = []
    for suffix, side in (("a", 0), ("b", side_b)):
        side_stats = group_stats.filter(F.col("side") == side).selectExpr(
            f"group_id AS group_{suffix}",
            *(f"{name} AS {name}_{suffix}" for name in stat_cols),
        )
        pairs = skew_join(pairs, side_stats, f"group_{suffix}")
        fields = ", ".join(f"{name}_{suffix} AS {name}" for name in stat_cols[1:])
        degree_limits.append(
            F.expr(f"struct({fields}, {side} AS side, group_{suffix} AS group_id)")
        )

    def meets_thresholds(shared: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - shared
        required_overlap = F.greatest(
            min_jaccard * union_size, min_share * F.greatest("size_a", "size_b")
        )
        return (shared >= min_shared) & (shared >= required_overlap - _SLACK)

    # Any shared user not yet counted was deferred by the group with the lower degree limit.
    pairs = pairs.withColumns(
        {"stricter": F.least(*degree_limits), "other": F.greatest(*degree_limits)}
    )
    candidates = pairs.filter(
        meets_thresholds(F.col("shared") + F.col("stricter.held_back"))
    )
    add_deferred = (
        _add_single_deferred_user if defers_at_most_one else _add_deferred_users
    )
    return (
        add_deferred(candidates, hot_links)
        .filter(meets_thresholds(F.col("shared")))
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
    )


def _compute_degree_limits(
    links: DataFrame, min_shared: int, min_share: float
) -> DataFrame:
    """Compute each group's ``size``, prefix degree limit ``max_load`` and deferred user count.

    ``held_user`` is one of the deferred users, or null. The window processes one row per distinct
    ``load``, not per user.
    """
    group_window = Window.partitionBy(*_GROUP)
    required_overlap = F.greatest(F.lit(min_shared), min_share * F.col("size") - _SLACK)
    is_deferred = (F.col("load") > 0) & (F.col("at_least_as_busy") < required_overlap)
    return (
        links.groupBy(*_GROUP, "load")
        .agg(F.count("*").alias("count"), F.max("user_id").alias("user_id"))
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "at_least_as_busy",
            F.sum("count").over(group_window.orderBy(F.desc("load"))),
        )
        .groupBy(*_GROUP, "size")
        .agg(
            F.max(F.when(is_deferred, 0).otherwise(F.col("load"))).alias("max_load"),
            F.sum(F.when(is_deferred, F.col("count")).otherwise(0)).alias("held_back"),
            F.max(F.when(is_deferred, F.col("user_id"))).alias("held_user"),
        )
    )


def _add_single_deferred_user(candidates: DataFrame, busy: DataFrame) -> DataFrame:
    """Single-join variant of ``_add_deferred_users`` for groups that defer only ``held_user``."""
    pair_cols = ["group_a", "group_b", "shared", "size_a", "size_b"]
    lookups = candidates.selectExpr(
        *pair_cols, "other.side", "other.group_id", "stricter.held_user AS user_id"
    )
    memberships = busy.selectExpr(*_GROUP, "user_id", "1 AS found")
    return (
        lookups.join(memberships, [*_GROUP, "user_id"], "left")
        .withColumn("shared", F.expr("shared + coalesce(found, 0)"))
        .select(*pair_cols)
    )


def _add_deferred_users(candidates: DataFrame, busy: DataFrame) -> DataFrame:
    """Add to ``shared`` the users deferred by the ``stricter`` group who are also in ``other``."""
    pair_cols = ["group_a", "group_b", "shared", "size_a", "size_b"]
    join_keys = [
        F.struct(f"{role}.side", f"{role}.group_id").alias(role)
        for role in ("stricter", "other")
    ]
    group_key = F.struct(*_GROUP)
    deferred_users = busy.filter("load > max_load").select(
        group_key.alias("stricter"), "user_id"
    )
    memberships = busy.select(
        group_key.alias("other"), "user_id", F.lit(True).alias("is_shared")
    )
    lookups = skew_join(
        candidates.select(*pair_cols, *join_keys), deferred_users, "stricter", "left"
    )
    return (
        lookups.join(memberships, ["other", "user_id"], "left")
        .groupBy(*pair_cols)
        .agg(F.count("is_shared").alias("found"))
        .withColumn("shared", F.col("shared") + F.col("found"))
        .drop("found")
    )
