"""Interest segmentation using k-means over the groups that users follow.

Each user is a unit vector with one dimension per group. MLlib's k-means broadcasts dense centroids
to every task, which does not scale to very large numbers of groups. Here the centroids are stored
in a DataFrame with one row per group, and each iteration takes two joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.ordering import get_top_n
from flocklens.operators.skew import balanced_join, skew_join
from flocklens.sources.scratch import IterationCheckpoint, materialize


def segment_users(
    links: DataFrame, num_segments: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return each user's ``group_count``, ``segment`` and squared ``distance`` to its centroid.

    Converges when the fraction of users closer to another centroid is at most ``tolerance``.
    """
    links = links.distinct()
    group_counts = links.groupBy("user_id").agg(F.count("*").alias("group_count"))
    vectors = balanced_join(links, group_counts, "user_id")
    vectors = materialize(vectors.withColumn("value", 1 / F.sqrt("group_count")))

    centroid_checkpoint = IterationCheckpoint()
    user_checkpoint = IterationCheckpoint()
    assignments = user_checkpoint.advance(_initial_assignments(vectors, num_segments))
    while True:
        sizes = dict(assignments.groupBy("segment").count().take(num_segments))
        if not sizes:
            return assignments.selectExpr(
                "user_id", "0L AS group_count", "segment", "0D AS distance"
            )
        centroids = centroid_checkpoint.advance(
            _compute_centroids(vectors, assignments, sizes)
        )
        distances = user_checkpoint.advance(
            _compute_distances(vectors, centroids, sorted(sizes), assignments)
        )
        reassignment_rate = distances.select(
            F.avg(F.expr("double(nearest <> segment)"))
        ).first()[0]
        if reassignment_rate <= tolerance:
            return distances.drop("nearest")
        assignments = distances.selectExpr("user_id", "nearest AS segment")


def _initial_assignments(vectors: DataFrame, num_segments: int) -> DataFrame:
    """Seed segments from the groups with the highest split gain; other users go to segment 0."""
    user_count = vectors.select(F.sum(F.expr("value * value"))).scalar()
    explained = F.pow(F.sum("value"), 2) / F.count("*")
    groups = vectors.groupBy("group_id").agg(
        explained.alias("explained"), F.count("*").alias("n")
    )
    groups = groups.withColumn(
        "gain", F.round(F.col("explained") * (1 - F.col("n") / user_count), 6)
    )
    seeds = get_top_n(groups, num_segments - 1, [F.desc("gain"), "group_id"]).select(
        "group_id", "place"
    )
    return (
        vectors.join(F.broadcast(seeds), "group_id", "left")
        .groupBy("user_id")
        .agg(F.expr("coalesce(min(place), 0) AS segment"))
    )


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute centroids as one row per group and one ``c<segment>`` column per non-empty segment."""
    means = (
        F.expr(f"sum(if(segment = {segment}, value, 0)) / {size} AS c{segment}")
        for segment, size in sizes.items()
    )
    return (
        balanced_join(vectors, assignments, "user_id").groupBy("group_id").agg(*means)
    )


def _compute_distances(
    vectors: DataFrame,
    centroids: DataFrame,
    segment_ids: list[int],
    assignments: DataFrame,
) -> DataFrame:
    """Compute each user's squared distance to their own centroid and their ``nearest`` segment."""
    sq_norms = centroids.selectExpr(*(f"sum(c{s} * c{s})" for s in segment_ids)).first()
    distances = F.array(
        *(
            1 + sq_norm - F.expr(f"2 * sum(value * c{s})")
            for s, sq_norm in zip(segment_ids, sq_norms, strict=True)
        )
    )
    nearest = "used[int(array_position(distances, shortest)) - 1]"
    return (
        skew_join(vectors, centroids, "group_id")
        .groupBy("user_id", "group_count")
        .agg(distances.alias("distances"), F.lit(segment_ids).alias("used"))
        .join(assignments, "user_id")
        .withColumn(
            "distance", F.expr("distances[int(array_position(used, segment)) - 1]")
        )
        .withColumn("shortest", F.array_min("distances"))
        .selectExpr(
            "user_id",
            "group_count",
            "segment",
            "greatest(distance, 0) AS distance",
            f"if(shortest < distance - 1e-9, {nearest}, segment) AS nearest",
        )
    )


def describe_segments(
    assignments: DataFrame, links: DataFrame, n: int = 10
) -> DataFrame:
    """Return each segment's size and its ``n`` most followed groups."""
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("segment_size"))
    follower_counts = (
        balanced_join(links, assignments.select("user_id", "segment"), "user_id")
        .groupBy("segment", "group_id")
        .agg(F.count_distinct("user_id").alias("followers"))
    )
    top_groups = get_top_n(
        follower_counts, n, [F.desc("followers"), "group_id"], ["segment"]
    )
    return sizes.join(top_groups, "segment")
