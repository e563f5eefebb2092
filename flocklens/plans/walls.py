"""Reports on wall posts and the accounts that like and repost them."""

from pyspark.sql import DataFrame, SparkSession

from flocklens.operators import history, walls
from flocklens.operators.flatten import flatten_posts, filter_recent_posts
from flocklens.operators.replies import parse_replies
from flocklens.sources.tables import open_tables


def latest_owner_posts(
    spark: SparkSession, data_dir: str, *, n: int = 100
) -> DataFrame:
    """Return the latest ``n`` owner-authored posts for each wall."""
    return walls.get_latest_owner_posts(open_tables(spark, data_dir)["posts"], n)


def wall_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post counts and engagement metrics by wall and week, by wall and overall."""
    return walls.compute_wall_engagement(open_tables(spark, data_dir)["posts"])


def top_posts(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return each wall's top ``n`` posts by number of distinct accounts that liked or reposted."""
    tables = open_tables(spark, data_dir)
    return walls.get_top_posts(tables["posts"], tables["reactions"], n)


def posting_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each wall's posting hours by likes to help choose publishing slots."""
    return walls.compute_posting_hour_performance(open_tables(spark, data_dir)["posts"])


def top_fans(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return each wall's ``n`` most active users, with their longest weekly activity streak."""
    return walls.top_fans(open_tables(spark, data_dir)["reactions"], n)


def member_reaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member and non-member reactions per group post, and non-members who later joined."""
    tables = open_tables(spark, data_dir)
    return walls.compute_member_reaction_share(
        tables["reactions"], tables["group_growth"]
    )


def repost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wall's reposts by source wall, including repost lag and likes."""
    return walls.summarize_repost_sources(open_tables(spark, data_dir)["posts"])


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each post's repost chain to its root, at any depth, and compute cascade sizes."""
    return walls.trace_repost_cascades(open_tables(spark, data_dir)["posts"])


def post_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like and view growth for recent posts between consecutive scans."""
    pages_df = parse_replies(open_tables(spark, data_dir)["responses"], "wall")
    return history.compute_post_counter_growth(
        filter_recent_posts(flatten_posts(pages_df))
    )
