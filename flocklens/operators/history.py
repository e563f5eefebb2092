"""Changes between consecutive scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.times import hours_between
from flocklens.operators.flatten import get_latest_records
from flocklens.operators.skew import skew_join


def with_previous_scan_id(scans: DataFrame) -> DataFrame:
    """Add ``previous_scan_id`` to each (``group_id``, ``scan_id``); null for a group's first scan."""
    previous_scan_id = F.lag("scan_id").over(
        Window.partitionBy("group_id").orderBy("scan_id")
    )
    return scans.withColumn("previous_scan_id", previous_scan_id)


def diff_consecutive_scans(
    snapshots: DataFrame, scan_pairs: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the enter and exit events for all ``scan_pairs``, compared in a single shuffle.

    ``snapshots`` holds the members of the scans referenced by ``scan_pairs``. A scan with no
    previous scan is compared with ``current``.
    """
    # Each scan is the new side of its own pair and the old side of the next pair.
    scan_sides = scan_pairs.selectExpr(
        "group_id",
        "scan_id AS link_id",
        "run_time AS action_dt",
        "stack(2, scan_id, true, previous_scan_id, false) AS (scan_id, is_new)",
    )
    snapshots = snapshots.select("group_id", "scan_id", "user_id")
    tagged_members = skew_join(
        snapshots, scan_sides, ["group_id", "scan_id"]
    ).unionByName(skew_join(current, scan_sides.filter("scan_id IS NULL"), "group_id"))
    return (
        tagged_members.groupBy("link_id", "group_id", "user_id", "action_dt")
        .agg(
            F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("any_new")
        )
        .filter("only_new OR NOT any_new")
        .selectExpr(
            "link_id AS scan_id",
            "group_id",
            "user_id",
            "if(only_new, 'enter', 'exit') AS action_type",
            "action_dt",
        )
    )


def group_history(entries: DataFrame, group_info: DataFrame) -> DataFrame:
    """Compare each scan of a group with its previous scan, falling back to the stored row."""
    value_cols = ["name", "screen_name", "members_count"]
    snapshots = get_latest_records(entries, ["group_id", "scan_id"])
    previous = F.lag(F.struct(*value_cols)).over(
        Window.partitionBy("group_id").orderBy(F.asc_nulls_first("scan_id"))
    )
    names_unchanged = "name <=> previous.name AND screen_name <=> previous.screen_name"
    return (
        snapshots.unionByName(group_info, allowMissingColumns=True)
        .withColumn("previous", previous)
        .filter("scan_id IS NOT NULL")
        .selectExpr(
            "group_id",
            "scan_id",
            *value_cols,
            "is_banned",
            "members_count - previous.members_count AS members_change",
            f"if(previous IS NULL, NULL, NOT ({names_unchanged})) AS renamed",
        )
    )


def compute_post_counter_growth(post_snapshots: DataFrame) -> DataFrame:
    """Compute the likes and views gained between consecutive scans of each post."""
    previous = F.lag(F.struct("scan_id", "run_time", "likes", "views")).over(
        Window.partitionBy("wall_id", "post_id").orderBy("scan_id")
    )
    return (
        get_latest_records(post_snapshots, ["wall_id", "post_id", "scan_id"])
        .withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .select(
            "wall_id",
            "post_id",
            "scan_id",
            F.col("previous.scan_id").alias("previous_scan_id"),
            hours_between("previous.run_time", "run_time").alias("hours_between"),
            F.expr("likes - previous.likes AS likes_gained"),
            F.expr("nullif(views, -1) - nullif(previous.views, -1) AS views_gained"),
        )
        .withColumn("likes_per_hour", F.try_divide("likes_gained", "hours_between"))
    )
