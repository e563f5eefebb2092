"""Approximate reports that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from flocklens.operators import sketches
from flocklens.operators.audience import group_subscriptions
from flocklens.operators.flatten import (
    flatten_subscriptions,
    extract_subscription_sections,
)
from flocklens.operators.replies import parse_replies
from flocklens.sources.outputs import save
from flocklens.sources.scratch import new_scratch_path
from flocklens.sources.tables import open_tables


def approx_wall_reach(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct reacting accounts per wall and month, and their totals.

    The sketches are saved as ``reach_summaries``, so other rollups need not rescan the data.
    """
    out_dir = out_dir or new_scratch_path(spark, "reach")
    summaries = sketches.reach_summaries(open_tables(spark, data_dir)["reactions"])
    return sketches.estimate_reach_totals(save(summaries, f"{out_dir}/reach_summaries"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reacting users per wall and day over rolling 7- and 28-day windows."""
    return sketches.estimate_rolling_reach(open_tables(spark, data_dir)["reactions"])


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.2,
    max_error: float = 0.018,
) -> DataFrame:
    """Find pairs of groups with similar subscriber sets, across all groups."""
    subscriptions = group_subscriptions(open_tables(spark, data_dir)["subscriptions"])
    return sketches.find_similar_audiences(subscriptions, min_similarity, max_error)


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of like and view counts, per wall and overall."""
    return sketches.estimate_counter_quantiles(open_tables(spark, data_dir)["posts"])


def approx_popular_groups(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most followed groups in raw subscription scans, before they are merged."""
    replies = parse_replies(open_tables(spark, data_dir)["responses"], "subscriptions")
    subscriptions = flatten_subscriptions(
        extract_subscription_sections(replies).filter("is_group = 1")
    )
    return sketches.find_popular_groups(
        subscriptions.withColumnRenamed("subscribed_on", "group_id"), min_share
    )
