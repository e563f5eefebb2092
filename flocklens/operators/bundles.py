"""Frequent itemset mining for groups that users follow together."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.overlap import compute_group_overlap
from flocklens.operators.skew import skew_join, semi_join
from flocklens.sources.scratch import materialize


def find_frequent_itemsets(
    links: DataFrame,
    min_baskets: int = 5,
    support_denominator: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` groups, with one basket per user.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``. Itemsets are extended one group at a time, and only by a group
    that forms a frequent pair with every existing item, so a large basket is never expanded into
    all its subsets. MLlib's FP-growth has no itemset size limit and would enumerate every subset
    of the groups shared by a few such baskets.

    Intermediate arrays hold only frequent groups, so their length is bounded by
    ``support_denominator`` times the mean basket size, regardless of user and group counts.
    """
    links = materialize(links.select("group_id", "user_id").distinct())
    basket_count = links.select("user_id").distinct().count()
    min_count = max(min_baskets, ceil(basket_count / support_denominator))
    frequent_groups = (
        links.groupBy("group_id").count().filter(F.col("count") >= min_count)
    )
    links = semi_join(links, frequent_groups, ["group_id"])

    frequent_pairs = materialize(compute_group_overlap(links, min_count))
    adjacency_lists = frequent_pairs.groupBy(F.col("group_a").alias("added")).agg(
        F.collect_list("group_b").alias("partners")
    )
    itemsets = current_level = frequent_pairs.selectExpr(
        "array(group_a, group_b) AS group_ids", "shared AS count"
    )

    # One row per frequent prefix and list of groups that can still extend it within a basket.
    prefixes = (
        links.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("group_id")).alias("rest"))
        .groupBy("rest")
        .count()
        .withColumn("group_ids", F.array().cast("array<bigint>"))
    )
    prefixes = _prune_candidates(_extend_itemsets(prefixes), adjacency_lists)
    for _ in range(3, max_size + 1):
        frequent_prefixes = semi_join(
            _extend_itemsets(prefixes), current_level, ["group_ids"]
        )
        prefixes = materialize(_prune_candidates(frequent_prefixes, adjacency_lists))
        counts = (
            _extend_itemsets(prefixes)
            .groupBy("group_ids")
            .agg(F.sum("count").alias("count"))
        )
        current_level = materialize(counts.filter(F.col("count") >= min_count))
        itemsets = itemsets.unionByName(current_level)
    support = F.try_divide("count", F.lit(basket_count)).alias("support")
    return itemsets.select("group_ids", F.col("count").alias("basket_count"), support)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    candidates = prefixes.withColumn("added", F.explode("rest"))
    return candidates.withColumn(
        "group_ids", F.array_append("group_ids", F.col("added"))
    )


def _prune_candidates(candidates: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Limit ``rest`` to groups frequently paired with the last added one, then merge duplicates."""
    return (
        skew_join(candidates, adjacency_lists, "added")
        .withColumn("rest", F.array_intersect("rest", "partners"))
        .filter("size(rest) > 0")
        .groupBy("group_ids", "rest")
        .agg(F.sum("count").alias("count"))
    )
