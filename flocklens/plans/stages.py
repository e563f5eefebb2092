"""Intermediate results of the jobs, exposed as individual stages.

Use these to debug or dry-run a job without modifying any stored table.
Each function returns the output of the corresponding operator.
"""

from pyspark.sql import DataFrame, SparkSession

from flocklens import HOME_GROUP_ID
from flocklens.functions.times import DateLike
from flocklens.operators import (
    audience,
    audits,
    campaigns,
    flatten,
    merge,
    publishing,
    targets,
    walls,
)
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import semi_join
from flocklens.plans.campaigns import FIRST_LIST
from flocklens.plans.exchange import register_views
from flocklens.plans.publishing import load_requests_and_photos
from flocklens.schemas import (
    MEMBERSHIP_KEY,
    REACTION_KEY,
    SUBSCRIPTION_KEY,
    SUBSCRIPTION_SECTION_KEY,
    get_column_names,
)
from flocklens.sources import sql
from flocklens.sources.scratch import materialize
from flocklens.sources.tables import open_tables

_PHOTO = ["request_id", "page_offset", "item_no", "photo_key"]


def _replies(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    return parse_replies(open_tables(spark, data_dir)["responses"], method)


def flatten_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten member batches into one row per listed user ID, with its scan position."""
    members_df = flatten.flatten_members(_replies(spark, data_dir, "members"))
    return members_df.select(*MEMBERSHIP_KEY, *flatten.LISTING_ORDER)


def flatten_posts(spark: SparkSession, data_dir: str, *, tz: str = "UTC") -> DataFrame:
    """Flatten wall pages into one ``posts`` row per item, with its scan position."""
    posts_df = flatten.flatten_posts(_replies(spark, data_dir, "wall"), tz)
    return posts_df.select(*get_column_names("posts"), *flatten.LISTING_ORDER)


def recent_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike | None = None,
    days: int = flatten.RECENT_DAYS,
    tz: str = "UTC",
) -> DataFrame:
    """Return snapshots of posts within the tracking window at scan time, or at ``as_of``."""
    snapshots_df = flatten.flatten_posts(_replies(spark, data_dir, "wall"), tz)
    recent_df = flatten.filter_recent_posts(snapshots_df, as_of, days, tz)
    return recent_df.select(*get_column_names("posts"), *flatten.LISTING_ORDER)


def flatten_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each like and repost page into one row per actor, with the page's scan position."""
    reactions_df = flatten.flatten_reactions(
        flatten.extract_reaction_pages(_replies(spark, data_dir, "reactions"))
    )
    return reactions_df.select(*REACTION_KEY, *flatten.LISTING_ORDER)


def union_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed reposts and likes using the reaction key columns, keeping duplicates."""
    pages_df = materialize(
        flatten.extract_reaction_pages(_replies(spark, data_dir, "reactions"))
    )
    reposts_df, likes_df = (
        pages_df.filter(pages_df.kind == kind) for kind in ("copies", "likes")
    )
    reactions_df = walls.union_reactions(
        *map(flatten.flatten_reactions, (reposts_df, likes_df))
    )
    return reactions_df.select(*REACTION_KEY)


def dedupe_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reactions across all scans."""
    return walls.dedupe_reactions(flatten_reactions(spark, data_dir))


def reactions_for_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reactions in scope for a wall refresh: those on recent posts."""
    reactions_df = open_tables(spark, data_dir)["reactions"]
    return walls.filter_reactions_by_posts(reactions_df, recent_posts(spark, data_dir))


def flatten_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten public profiles into one row per subscription, with the profile's scan position."""
    sections_df = flatten.extract_subscription_sections(
        _replies(spark, data_dir, "subscriptions")
    )
    return flatten.flatten_subscriptions(sections_df).select(
        *SUBSCRIPTION_KEY, *flatten.LISTING_ORDER
    )


def flatten_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten group responses into one ``group_info`` row per entry, with its scan position."""
    groups_df = flatten.flatten_groups(_replies(spark, data_dir, "groups"))
    return groups_df.select(*get_column_names("group_info"), *flatten.LISTING_ORDER)


def monitored_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default target groups for a member refresh."""
    return targets.monitored_groups(open_tables(spark, data_dir)["monitored_groups"])


def default_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default target walls for a wall refresh."""
    return targets.get_default_walls(open_tables(spark, data_dir)["monitored_groups"])


def restrict_to_targets(
    spark: SparkSession, data_dir: str, *, groups: targets.Targets = None
) -> DataFrame:
    """Return stored memberships in scope for refreshing ``groups`` (default: monitored groups)."""
    members_df = open_tables(spark, data_dir)["group_members"]
    return targets.restrict_to_targets(
        members_df,
        "group_id",
        groups,
        defaults=lambda: monitored_groups(spark, data_dir),
    )


def select_audience(
    spark: SparkSession, data_dir: str, *, view: str = "user_scores"
) -> DataFrame:
    """Select the users from a stored table or a caller-defined view."""
    register_views(spark, data_dir)
    return sql.select_audience(spark, view)


def seed_members(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Return the seed users for an audience extension."""
    return audience.seed_members(
        open_tables(spark, data_dir)["group_members"], home_group
    )


def compute_group_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known subscribers of each group."""
    return audience.group_popularity(open_tables(spark, data_dir)["subscriptions"])


def _load_member_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    batches_df = materialize(_replies(spark, data_dir, "members"))
    scope_df = materialize(
        audits.latest_complete_scans(audits.audit_members(batches_df))
    )
    snapshot_df = semi_join(
        flatten.flatten_members(batches_df), scope_df, ["group_id", "scan_id"]
    )
    return open_tables(spark, data_dir)["group_members"], snapshot_df, scope_df


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the enter and exit events from refreshing all scanned groups, monitored or not."""
    return merge.member_changes(*_load_member_merge_inputs(spark, data_dir))


def merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the member table after refreshing all scanned groups."""
    merged_df = merge.merge_members(*_load_member_merge_inputs(spark, data_dir))
    return merged_df.filter("status <> 'exit'").select(*MEMBERSHIP_KEY)


def merge_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each subscription's merge status after refreshing all fetched users."""
    sections_df = flatten.extract_subscription_sections(
        _replies(spark, data_dir, "subscriptions")
    )
    scope_df = materialize(
        flatten.get_latest_records(sections_df, SUBSCRIPTION_SECTION_KEY)
    )
    existing_df = open_tables(spark, data_dir)["subscriptions"]
    return merge.merge_subscriptions(
        existing_df, flatten.flatten_subscriptions(scope_df), scope_df
    )


def merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each group's row and merge status after upserting all landed entries."""
    existing_df = open_tables(spark, data_dir)["group_info"]
    return merge.merge_groups(existing_df, flatten_groups(spark, data_dir))


def merge_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the posts table after upserting recent posts from all scans and walls."""
    return merge.merge_posts(
        open_tables(spark, data_dir)["posts"], recent_posts(spark, data_dir)
    )


def campaign_audience(
    spark: SparkSession, data_dir: str, *, list_name: str = FIRST_LIST
) -> DataFrame:
    """Return the rows of one campaign list, keeping duplicates."""
    return campaigns.get_campaign_audience(
        open_tables(spark, data_dir)["campaign_lists"], list_name
    )


def campaign_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = FIRST_LIST,
    home_group: int = HOME_GROUP_ID,
) -> DataFrame:
    """Return the enter events in the campaign report and how many times each is counted."""
    audience_df = campaign_audience(spark, data_dir, list_name=list_name)
    growth_df = open_tables(spark, data_dir)["group_growth"]
    return campaigns.get_campaign_entries(growth_df, audience_df, home_group)


def attribute_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = FIRST_LIST,
    home_group: int = HOME_GROUP_ID,
) -> DataFrame:
    """Attribute each enter event in the campaign report to its source group."""
    entries_df = campaign_entries(
        spark, data_dir, list_name=list_name, home_group=home_group
    )
    return campaigns.attribute_entries(
        entries_df, open_tables(spark, data_dir)["user_scores"]
    )


def conversion_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = FIRST_LIST,
    home_group: int = HOME_GROUP_ID,
) -> DataFrame:
    """Compute the campaign report's metrics without the cost of ranking and sorting."""
    attributed_df = attribute_entries(
        spark, data_dir, list_name=list_name, home_group=home_group
    )
    return campaigns.compute_conversion_by_group(attributed_df)


def _load_valid_requests_and_photos(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests_df, photos_df = load_requests_and_photos(open_tables(spark, data_dir))
    return requests_df.filter("status = 'ok'"), photos_df


def album_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos for each valid publishing request, with their listing positions."""
    requests_df, photos_df = _load_valid_requests_and_photos(spark, data_dir)
    return publishing.album_photos(photos_df, requests_df).select(*_PHOTO)


def exclude_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos for each valid request, filtering out those on its exclusion list."""
    requests_df, photos_df = _load_valid_requests_and_photos(spark, data_dir)
    albums_df = publishing.album_photos(photos_df, requests_df)
    return publishing.exclude_photos(
        albums_df, publishing.get_excluded_keys(requests_df)
    ).select(*_PHOTO)


def count_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, excluded and publishable photos for each valid request."""
    requests_df, photos_df = _load_valid_requests_and_photos(spark, data_dir)
    return publishing.count_excluded(photos_df, requests_df)
