"""Flatten nested API responses into rows.

Flattening does not deduplicate. Each row carries ``LINEAGE_COLUMNS`` so that downstream steps can
identify the latest version of a record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions.ids import photo_key, split_id
from flocklens.functions.times import DateLike, from_epoch, moment, to_local
from flocklens.operators.ordering import get_last_per_key
from flocklens.operators.skew import semi_join

LISTING_ORDER = ["scan_id", "page_offset", "item_no"]
LINEAGE_COLUMNS = [*LISTING_ORDER, "run_time", "landed_at"]

# A post's counters and reactions are tracked for this many days.
RECENT_DAYS = 10


def _explode_items(responses: DataFrame) -> DataFrame:
    return responses.select("*", F.posexplode("items").alias("item_no", "item"))


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key, ordered by scan and then by position within the scan."""
    return get_last_per_key(df, key, LISTING_ORDER)


def filter_latest_scans(responses: DataFrame) -> DataFrame:
    """Keep only the responses with the highest ``scan_id`` for each key."""
    latest_scans = responses.groupBy("key_id").agg(F.max("scan_id").alias("scan_id"))
    return semi_join(responses, latest_scans, ["key_id", "scan_id"])


def flatten_members(responses: DataFrame) -> DataFrame:
    """Flatten member batches into ``group_id`` and ``user_id`` rows."""
    exploded = _explode_items(responses).filter("item IS NOT NULL")
    return exploded.selectExpr(
        "key_id AS group_id", "item AS user_id", *LINEAGE_COLUMNS
    )


def post_columns(wall_id: str, tz: str) -> list[Column]:
    """Return expressions that map the wall post in column ``item`` to the posts table schema.

    Old posts have no view counter, so ``views`` defaults to -1. Both repost source IDs default
    to 0 for posts that are not reposts.
    """
    return [
        *split_id(wall_id, "source_id", "is_posted_by_user"),
        F.expr("item.id AS post_id"),
        F.expr("item.comments.count AS comments"),
        F.expr("item.likes.count AS likes"),
        F.expr("item.reposts.count AS reposts"),
        F.expr("coalesce(item.views.count, -1) AS views"),
        F.expr(
            "coalesce(get(item.copy_history, 0).owner_id, 0) AS repost_from_source_id_signed"
        ),
        F.expr("coalesce(get(item.copy_history, 0).id, 0) AS repost_from_post_id"),
        from_epoch("item.date", tz).alias("posted_dt_precise"),
        F.expr("item.from_id AS author_id"),
    ]


def flatten_posts(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """Flatten wall pages into one row per post, with a signed ``wall_id`` and times in ``tz``."""
    wall_id = F.col("key_id").alias("wall_id")
    return _explode_items(responses).select(
        *post_columns("key_id", tz), wall_id, *LINEAGE_COLUMNS
    )


def filter_recent_posts(
    posts: DataFrame,
    as_of: DateLike | None = None,
    days: int = RECENT_DAYS,
    tz: str = "UTC",
) -> DataFrame:
    """Keep posts published strictly after midnight ``days`` days before the date of ``as_of``.

    If ``as_of`` is omitted, each row uses its own scan's ``run_time`` converted to ``tz``, which
    must be the time zone of the post timestamps.
    """
    as_of_date = F.to_date(to_local("run_time", tz) if as_of is None else moment(as_of))
    return posts.filter(
        F.col("posted_dt_precise") > F.date_sub(as_of_date, days).cast("timestamp_ntz")
    )


def extract_reaction_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page of likes or reposts, with signed actor IDs in the ``items`` array.

    The cursor record at the end of each response has no ``post_id`` and is dropped.
    """
    pages = _explode_items(responses).selectExpr(
        "key_id AS wall_id", "kind", "item.*", *LINEAGE_COLUMNS
    )
    return pages.filter("post_id IS NOT NULL")


def reaction_list_columns() -> list[Column]:
    """Map ``kind``, ``wall_id`` and ``post_id`` to the reactions table schema."""
    return [
        F.expr("int(kind = 'likes') AS is_like"),
        *split_id("wall_id", "target_id", "is_target_a_user"),
        F.col("post_id").alias("target_post_id"),
    ]


def flatten_reactions(pages: DataFrame) -> DataFrame:
    """Flatten each reaction page into one row per actor."""
    is_like, target_id, is_target_a_user, target_post_id = reaction_list_columns()
    actor = split_id("actor", "actor_id", "is_actor_a_user")
    exploded = pages.withColumn("actor", F.explode("items")).filter("actor IS NOT NULL")
    return exploded.select(
        is_like, *actor, target_id, target_post_id, is_target_a_user, *LINEAGE_COLUMNS
    )


def extract_subscription_sections(responses: DataFrame) -> DataFrame:
    """Return one row per list of followed groups (``is_group`` 1) or users (0) in each item.

    Empty lists are kept because they confirm that the user has no subscriptions of that type.
    Private profiles and missing sections produce no row, since their subscriptions are unknown.
    """
    unpivot_expr = (
        "stack(2, 1, item.groups.items, 0, item.users.items) AS (is_group, items)"
    )
    sections = _explode_items(responses).selectExpr(
        "item.user_id", unpivot_expr, *LINEAGE_COLUMNS
    )
    return sections.filter("user_id IS NOT NULL AND items IS NOT NULL")


def flatten_subscriptions(sections: DataFrame) -> DataFrame:
    """Flatten each subscription section into one row per followed ID."""
    exploded = sections.selectExpr(
        "user_id", "is_group", "explode(items) AS subscribed_on", *LINEAGE_COLUMNS
    )
    return exploded.filter("subscribed_on IS NOT NULL")


def flatten_groups(responses: DataFrame) -> DataFrame:
    """Return one group_info row per item. Banned groups lack a member count, so it is set to 0."""
    return (
        _explode_items(responses)
        .filter("item.id IS NOT NULL")
        .selectExpr(
            "item.id AS group_id",
            "item.name",
            "item.screen_name",
            "coalesce(item.members_count, 0) AS members_count",
            "item.members_count IS NULL AS is_banned",
            *LINEAGE_COLUMNS,
        )
    )


def flatten_photos(responses: DataFrame) -> DataFrame:
    """Return the requested ``source_id`` (signed), ``album_id`` and ``photo_key`` of each photo."""
    key = photo_key("item.owner_id", "item.id").alias("photo_key")
    return _explode_items(responses).select(
        F.col("key_id").alias("source_id"), "item.album_id", key, *LINEAGE_COLUMNS
    )
