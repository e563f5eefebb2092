"""Build posting schedules for album photos. This module does not publish anything."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.functions.times import parse_date, to_epoch
from flocklens.operators.ordering import get_top_n, with_row_number
from flocklens.operators.skew import balanced_join, skew_join

# The local times at which photos are published each day.
DAILY_SLOTS = (
    "06:44",
    "07:44",
    "11:44",
    "12:44",
    "17:44",
    "19:44",
    "20:44",
    "21:44",
    "22:44",
    "23:44",
)

_ALBUM_KEY = ["source_id", "album_id"]


def validate_requests(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Add each request's start date, ``since``, and its validation ``status``.

    ``audit`` has one row per owner, for the listing that will be used. The status is
    'bad_request', 'not_scanned', 'incomplete' or 'ok'.
    """
    listings = audit.selectExpr("owner_id AS source_id", "is_complete")
    is_invalid = (
        "source_id IS NULL OR album_id IS NULL OR to_group IS NULL OR since IS NULL"
    )
    status = (
        F.when(F.expr(is_invalid), "bad_request")
        .when(F.col("is_complete").isNull(), "not_scanned")
        .when(~F.col("is_complete"), "incomplete")
        .otherwise("ok")
    )
    parsed_requests = requests.withColumn("since", parse_date("since_dt"))
    joined = skew_join(parsed_requests, listings, "source_id", "left", salts=1)
    return joined.select(*parsed_requests.columns, status.alias("status"))


def get_excluded_keys(requests: DataFrame) -> DataFrame:
    """Explode each request's exclusion list into one row per distinct ``photo_key``."""
    photo_key = F.explode(F.array_distinct("excluded_photos")).alias("photo_key")
    return requests.select("request_id", *_ALBUM_KEY, photo_key)


def album_photos(photos: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its album's photos, preserving duplicates and listing positions."""
    listed_photos = photos.select(*_ALBUM_KEY, "photo_key", "page_offset", "item_no")
    return skew_join(
        listed_photos,
        requests.select("request_id", *_ALBUM_KEY, "to_group", "since"),
        _ALBUM_KEY,
    )


def exclude_photos(photos: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the photos on each request's exclusion list."""
    return photos.join(excluded_keys, ["request_id", "photo_key"], "left_anti")


def count_excluded(photos: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's ``album_photos``, distinct excluded photos and photos ``to_publish``.

    Each album is aggregated once, regardless of how many requests reference it.
    """
    photo_counts = photos.groupBy(*_ALBUM_KEY, "photo_key").count()
    album_counts = photo_counts.groupBy(*_ALBUM_KEY).agg(
        F.sum("count").alias("album_photos")
    )
    excluded_counts = (
        get_excluded_keys(requests)
        .join(photo_counts, [*_ALBUM_KEY, "photo_key"])
        .groupBy("request_id")
        .agg(F.count("*").alias("excluded_count"), F.sum("count").alias("dropped"))
    )
    return (
        skew_join(
            requests.select("request_id", *_ALBUM_KEY),
            album_counts,
            _ALBUM_KEY,
            "left",
            salts=1,
        )
        .join(excluded_counts, "request_id", "left")
        .fillna(0, ["album_photos", "excluded_count", "dropped"])
        .selectExpr(
            "request_id",
            "album_photos",
            "excluded_count",
            "album_photos - dropped AS to_publish",
        )
    )


def assign_publish_slots(
    photos: DataFrame, tz: str, slots: Sequence[str] = DAILY_SLOTS
) -> DataFrame:
    """Assign each request's photos to the daily ``slots`` in listing order, from its start date.

    ``post_time`` is local time in ``tz`` and ``publish_date`` is the same instant in epoch seconds.
    """
    photos = photos.select(
        "request_id", "to_group", "since", "photo_key", "page_offset", "item_no"
    )
    numbered = with_row_number(
        photos, ["page_offset", "item_no"], "place", ["request_id"]
    )
    slot_no = F.col("place") - 1
    post_date = F.date_add("since", F.floor(slot_no / len(slots)).cast("int"))
    time_of_day = F.lit(list(slots))[(slot_no % len(slots)).cast("int")]
    post_time = post_date.cast("timestamp_ntz") + time_of_day.cast(
        "interval hour to minute"
    )
    return numbered.select(
        "request_id",
        slot_no.alias("slot_no"),
        (-F.col("to_group")).alias("owner_id"),
        F.lit(1).alias("from_group"),
        F.concat(F.lit("photo"), "photo_key").alias("attachments"),
        post_time.alias("post_time"),
        to_epoch(post_time, tz).alias("publish_date"),
    )


def count_slot_claims(calendar: DataFrame) -> DataFrame:
    """For each post in a stored calendar, count the posts scheduled for the same group and time.

    ``claims`` includes the post itself, and ``rival_id`` is the lowest conflicting request ID.
    ``new_rivals`` counts the requests that first conflict with this one at this slot. A request's
    slots are consecutive, so two requests first conflict at the starting slot of one of them.
    """
    slot_key = ["to_group", "post_time"]
    posts = calendar.selectExpr(
        "request_id", "slot_no", "-owner_id AS to_group", "post_time"
    )
    lowest_two_requests = get_top_n(posts, 2, ["request_id"], slot_key).groupBy(
        *slot_key
    )
    slot_stats = (
        posts.groupBy(*slot_key)
        .agg(F.count("*").alias("claims"), F.expr("count_if(slot_no = 0) AS starters"))
        .join(
            lowest_two_requests.agg(F.collect_list("request_id").alias("lowest")),
            slot_key,
        )
    )
    return balanced_join(posts, slot_stats, slot_key).selectExpr(
        *slot_key,
        "request_id",
        "claims",
        "array_min(array_remove(lowest, request_id)) AS rival_id",
        "if(slot_no = 0, claims - 1, starters) AS new_rivals",
    )


def summarize_conflicts_by_request(slot_claims: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_slot_claims`` per request, without a pairwise self-join."""
    conflict_time = F.when(F.col("claims") > 1, F.col("post_time"))
    return slot_claims.groupBy("request_id", "to_group").agg(
        F.count("*").alias("slot_count"),
        F.count(conflict_time).alias("clashing_slots"),
        F.sum("new_rivals").alias("rivals"),
        F.min("rival_id").alias("first_rival_id"),
        F.min(conflict_time).alias("first_clash_time"),
        F.max(conflict_time).alias("last_clash_time"),
    )
