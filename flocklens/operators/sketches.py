"""Estimates from compact, mergeable sketches, for metrics that are expensive to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.ids import reaction_wall_id, signed_id
from flocklens.operators.ordering import get_top_n
from flocklens.operators.overlap import compute_group_overlap
from flocklens.operators.skew import balanced_join
from flocklens.operators.walls import dedupe_posts
from flocklens.sources.scratch import materialize

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, standard error 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def reach_summaries(reactions: DataFrame) -> DataFrame:
    """Compute the reaction count and an HLL ``sketch`` of distinct actors per wall and month."""
    month_start = F.trunc(F.to_date("first_seen_dt"), "month").alias("month_start")
    sketch = F.hll_sketch_agg(signed_id("actor_id", "is_actor_a_user"), _HLL_BITS)
    return (
        reactions.filter("first_seen_dt IS NOT NULL")
        .groupBy(reaction_wall_id(), month_start)
        .agg(F.count("*").alias("reaction_count"), sketch.alias("sketch"))
    )


def estimate_reach_totals(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate ``reach`` per wall and month, per wall, per month and overall."""
    return summaries.cube("wall_id", "month_start").agg(
        F.sum("reaction_count").alias("reaction_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
    )


def estimate_rolling_reach(
    reactions: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate the distinct users who reacted in each trailing window, per wall and day."""
    day_window = Window.partitionBy("wall_id").orderBy("day")
    active_days = (
        reactions.filter("is_actor_a_user = 1 AND first_seen_dt IS NOT NULL")
        .groupBy(
            reaction_wall_id(), F.unix_date(F.to_date("first_seen_dt")).alias("day")
        )
        .agg(F.hll_sketch_agg("actor_id", _HLL_BITS).alias("sketch"))
        .withColumn(
            "quiet_until", F.coalesce(F.lead("day").over(day_window) - 1, "day")
        )
    )
    all_days = active_days.selectExpr(
        "wall_id",
        "sketch",
        "posexplode(sequence(day, quiet_until)) AS (days_since, day)",
    )
    merged_sketch = F.hll_union_agg(F.expr("if(days_since = 0, sketch, NULL)"))
    estimates = (
        F.hll_sketch_estimate(
            merged_sketch.over(day_window.rowsBetween(1 - days, 0))
        ).alias(f"reach_{days}d")
        for days in window_days
    )
    return all_days.select(
        "wall_id", F.date_from_unix_date("day").alias("reach_date"), *estimates
    )


def estimate_counter_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of likes and views, per wall and overall, ignoring missing values."""
    metric_values = dedupe_posts(posts, "likes", "views").selectExpr(
        "wall_id",
        "stack(2, 'likes', likes, 'views', if(views >= 0, views, NULL)) AS (metric, value)",
    )
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        metric_values.filter("value IS NOT NULL")
        .groupingSets([["wall_id", "metric"], ["metric"]], "wall_id", "metric")
        .agg(F.count("*").alias("value_count"), quantiles.alias("q"))
        .selectExpr(
            "wall_id",
            "metric",
            "value_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_popular_groups(mentions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """For each ``scan_id``, find every ``group_id`` with at least ``min_share`` of the scan's rows.

    Uses a single-pass frequent-items sketch with error below a tenth of ``min_share``. The
    threshold is 75% of ``min_share``, so that estimation error cannot cause false negatives.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    return (
        mentions.groupBy("scan_id")
        .agg(
            F.count("*").alias("total_mentions"),
            F.expr(f"approx_top_k(group_id, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr("scan_id", "total_mentions", "inline(top) AS (group_id, mentions)")
        .filter(F.col("mentions") >= 0.75 * min_share * F.col("total_mentions"))
        .select("scan_id", "group_id", "total_mentions", "mentions")
    )


def find_similar_audiences(
    links: DataFrame, min_similarity: float = 0.2, max_error: float = 0.018
) -> DataFrame:
    """Find pairs of groups with similar audiences, by estimated Jaccard similarity.

    A group's signature is its k lowest user hashes (a bottom-k sketch), with k chosen so that the
    standard error is at most ``max_error``. There is no sampling error if both groups have at most
    k users. Returns every pair whose estimate is at least ``min_similarity - max_error``.
    """
    if not 0 < max_error < min_similarity:
        raise ValueError("max_error must lie between 0 and min_similarity")
    sketch_size = math.ceil(0.25 / max_error**2)
    threshold = min_similarity - max_error
    links = materialize(
        links.select("group_id", F.xxhash64("user_id").alias("user_id")).distinct()
    )
    sampled = materialize(
        get_top_n(links, sketch_size, ["user_id"], ["group_id"]).drop("place")
    )
    signatures = (
        sampled.groupBy("group_id")
        .agg(F.collect_list("user_id").alias("signature"))
        .join(links.groupBy("group_id").count(), "group_id")
    )
    # An estimate's denominator is at least the larger signature's size, so no valid pair is pruned.
    pairs = materialize(
        compute_group_overlap(sampled, 1, min_share=threshold).select(
            "group_a", "group_b"
        )
    )
    for suffix in ("a", "b"):
        side_signatures = signatures.toDF(
            f"group_{suffix}", f"signature_{suffix}", f"size_{suffix}"
        )
        pairs = balanced_join(pairs, side_signatures, f"group_{suffix}")

    # Both signatures are complete up to this hash. It is null if neither was truncated.
    hash_cutoff = F.least(
        *(
            F.expr(
                f"if(size_{side} > {sketch_size}, array_max(signature_{side}), NULL)"
            )
            for side in "ab"
        )
    )
    intersection_size, union_size = (
        F.expr(
            f"size(filter({set_op}(signature_a, signature_b), h -> (h > horizon) IS NOT TRUE))"
        )
        for set_op in ("array_intersect", "array_union")
    )
    return (
        pairs.withColumn("horizon", hash_cutoff)
        .select(
            "group_a",
            "group_b",
            "size_a",
            "size_b",
            (intersection_size / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
