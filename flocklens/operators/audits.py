"""Completeness checks that reconcile each scan against the counts declared by the API.

Failed checks are returned as rows rather than raised, so one bad group does not block the others.
Merging only the scans that pass prevents a partial load from looking like mass member churn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions.times import to_epoch
from flocklens.operators.flatten import RECENT_DAYS
from flocklens.operators.ordering import with_running_total
from flocklens.operators.skew import skew_join
from flocklens.schemas import PAGE_SIZE, WALL_PAGE_SIZE
from flocklens.sources.scratch import materialize

SCANNED_LIST = ["scan_id", "wall_id", "kind", "post_id"]


def _explode_items(replies: DataFrame, items: str = "items") -> DataFrame:
    """Explode to one row per item; an empty page yields one row with a null ``item_no``."""
    return replies.select("*", F.posexplode_outer(items).alias("item_no", "item"))


def audit_members(replies: DataFrame) -> DataFrame:
    """Compare the distinct user count with the last batch's declared count, per scan and group.

    ``finished_at`` is the ingestion time of the scan's last reply.
    """
    return (
        _explode_items(replies)
        .groupBy("scan_id", F.col("key_id").alias("group_id"))
        .agg(
            F.expr("count_if(coalesce(item_no, 0) = 0) AS batches"),
            F.count_distinct("item").alias("distinct_members"),
            F.max_by("count", "page_offset").alias("declared_count"),
            F.max("run_time").alias("run_time"),
            F.max("landed_at").alias("finished_at"),
        )
        .withColumn("is_complete", F.expr("distinct_members = declared_count"))
    )


def _get_latest_scans(complete_scans: DataFrame, *key: str) -> DataFrame:
    return complete_scans.groupBy(*key).agg(
        F.max("scan_id").alias("scan_id"),
        F.max_by("run_time", "scan_id").alias("run_time"),
    )


def latest_complete_scans(audit: DataFrame) -> DataFrame:
    """Return the highest complete ``scan_id`` and its ``run_time`` for each ``group_id``."""
    return _get_latest_scans(audit.filter("is_complete"), "group_id")


def member_batch_profile(replies: DataFrame) -> DataFrame:
    """Count the IDs in each member batch and those not seen in an earlier batch of its scan."""
    batch_key = ["scan_id", "key_id", "page_offset"]
    new_members = (
        replies.select(*batch_key, F.explode(F.array_compact("items")).alias("user_id"))
        .groupBy("scan_id", "key_id", "user_id")
        .agg(F.min("page_offset").alias("page_offset"))
        .groupBy(*batch_key)
        .agg(F.count("*").alias("new_members"))
    )
    batch_sizes = replies.selectExpr(
        *batch_key,
        "last_offset",
        "count AS declared_count",
        "bigint(size(items)) AS received",
        "bigint(size(array_distinct(array_compact(items)))) AS distinct_members",
    )
    profile = batch_sizes.join(new_members, batch_key, "left").fillna(
        0, ["new_members"]
    )
    return profile.withColumnRenamed("key_id", "group_id")


def audit_photos(replies: DataFrame) -> DataFrame:
    """Compare photos received (duplicates included) to the last page's count, per scan and owner."""
    return (
        _explode_items(replies, "items.id")
        .groupBy("scan_id", F.col("key_id").alias("owner_id"))
        .agg(
            F.count("item_no").alias("received"),
            F.count_distinct("item").alias("distinct_photos"),
            F.max_by("count", "page_offset").alias("declared_count"),
        )
        .withColumn("is_complete", F.expr("received = declared_count"))
    )


def add_unreadable_scans(
    audit: DataFrame, responses: DataFrame, method: str, key: str
) -> DataFrame:
    """Add scans that have only unparseable responses to the audit, marked as incomplete."""
    method_responses = responses.filter(
        (F.col("method") == method) & F.col("key_id").isNotNull()
    )
    scans = method_responses.select("scan_id", F.col("key_id").alias(key)).distinct()
    return scans.join(audit, ["scan_id", key], "left").fillna(False, ["is_complete"])


def _page_priority() -> Column:
    """Return a sort key for a listing's pages; the highest page has the authoritative count."""
    return F.struct("offset", "page_offset", "item_no", "count")


def check_reaction_list_completeness(pages: DataFrame) -> DataFrame:
    """Check that every page below the declared count was ingested, per scan, post and kind.

    Each page emits its own offset as present and the next offset as expected. The lowest expected
    offset that is missing is the first gap. This avoids collecting a list's offsets in one place.
    """
    page_size = PAGE_SIZE["reactions"]
    next_offset = (
        f"if(offset >= 0 AND offset % {page_size} = 0, offset + {page_size}, NULL)"
    )
    offsets = (
        pages.drop("items")
        .selectExpr(
            "*", f"stack(2, offset, true, {next_offset}, false) AS (slot, is_present)"
        )
        .groupBy(*SCANNED_LIST, "slot")
        .agg(
            F.bool_or("is_present").alias("is_present"),
            F.max(_page_priority()).alias("last_page"),
            F.max("run_time").alias("run_time"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    return (
        offsets.groupBy(*SCANNED_LIST)
        .agg(
            F.expr("count(slot) FILTER (WHERE is_present) AS page_count"),
            F.max("last_page")["count"].alias("declared_count"),
            F.expr("bool_or(is_present AND slot <=> 0) AS has_start"),
            F.expr("min(slot) FILTER (WHERE NOT is_present) AS first_gap"),
            F.max("run_time").alias("run_time"),
            F.max("landed_at").alias("landed_at"),
        )
        .withColumn(
            "is_gapless", F.expr("(has_start AND first_gap >= declared_count) IS TRUE")
        )
        .drop("has_start", "first_gap")
    )


def latest_gapless_lists(lists: DataFrame) -> DataFrame:
    """Return the highest gapless ``scan_id`` and its ``run_time`` for each post and kind."""
    return _get_latest_scans(lists.filter("is_gapless"), "wall_id", "kind", "post_id")


def audit_reactions(pages: DataFrame) -> DataFrame:
    """Add each list's distinct actor count and shortfall to ``check_reaction_list_completeness``."""
    actor_counts = (
        pages.select(*SCANNED_LIST, F.explode_outer("items").alias("actor"))
        .groupBy(*SCANNED_LIST)
        .agg(F.count_distinct("actor").alias("distinct_actors"))
    )
    audit = check_reaction_list_completeness(pages).join(actor_counts, SCANNED_LIST)
    return audit.withColumn("shortfall", F.expr("declared_count - distinct_actors"))


def compute_reaction_totals(pages: DataFrame) -> DataFrame:
    """Count requested posts, distinct reactions and distinct actors per scan, wall and kind."""
    key = ["scan_id", "wall_id", "kind"]
    # Append a null sentinel actor to each page; its group counts all posts, even without reactions.
    actors = F.explode(F.array_append("items", F.lit(None).cast("bigint"))).alias(
        "actor"
    )
    return (
        pages.select(*key, "post_id", actors)
        .groupBy(*key, "actor")
        .agg(F.count_distinct("post_id").alias("posts"))
        .groupBy(*key)
        .agg(
            F.expr("sum(if(actor IS NULL, posts, 0)) AS post_count"),
            F.expr("sum(if(actor IS NULL, 0, posts)) AS reaction_count"),
            F.count("actor").alias("actor_count"),
        )
    )


def find_missing_pages(
    pages: DataFrame, keys: Sequence[str], step: int | Column
) -> DataFrame:
    """Return each ``missing_offset`` among 0, ``step``, ... below a listing's declared count.

    Each row of ``pages`` covers the offsets from ``offset`` to ``last_offset``. It also has its
    declared ``count``, plus ``page_offset`` and ``item_no`` as tiebreakers. Key comparison is
    null-safe.
    """
    pages = pages.withColumn("step", F.lit(step).cast("bigint"))
    declared_counts = pages.groupBy(*keys, "step").agg(
        F.max(_page_priority())["count"].alias("count")
    )
    # Generate offsets in chunks to bound array size, however large the declared count is.
    max_offset = "greatest(count - 1, 0)"
    chunks = declared_counts.selectExpr(
        "*", f"explode(sequence(0L, {max_offset}, 10000 * step)) AS start"
    )
    offsets = f"sequence(start, least(start + 9999 * step, {max_offset}), step)"
    expected = chunks.selectExpr(*keys, f"explode({offsets}) AS missing_offset")
    covered = (
        pages.withColumn("first_offset", F.expr("offset + pmod(-offset, step)"))
        .filter("first_offset <= last_offset")
        .selectExpr(*keys, "explode(sequence(first_offset, last_offset, step))")
    )
    return expected.subtract(covered)


def audit_wall_paging(replies: DataFrame, requested_walls: DataFrame) -> DataFrame:
    """Report where and why each wall's pagination ends, starting from offset 0.

    ``requested_walls`` has the distinct ``scan_id`` and ``wall_id`` of all requests. Pagination
    ends at the lowest offset that either meets a fetcher stop condition or starts a gap.
    """
    key = ["scan_id", "wall_id"]
    page_size = WALL_PAGE_SIZE
    cutoff = F.date_sub(F.to_date("run_time"), RECENT_DAYS).cast("timestamp_ntz")
    is_old = F.try_element_at("items", F.lit(-1))["date"] < to_epoch(cutoff, "UTC")
    pages = replies.filter(
        f"page_offset >= 0 AND page_offset % {page_size} = 0"
    ).select(
        "scan_id",
        F.col("key_id").alias("wall_id"),
        "page_offset",
        "count",
        F.size("items").alias("size"),
        is_old.alias("is_old"),
    )
    pages = with_running_total(
        materialize(pages), "size", ["page_offset"], "received", key
    )
    pages = materialize(
        pages.withColumn("page_count", F.expr(f"page_offset div {page_size} + 1"))
    )
    status = (
        F.when(F.col("received") == 0, "empty")
        .when(F.col("received") == F.col("count"), "whole_wall")
        .when(F.col("is_old"), "past_horizon")
    )
    page_key = [*key, "page_offset"]
    stop_pages = pages.select(
        *page_key, "page_count", "received", status.alias("status")
    ).dropna()
    gaps = (
        pages.selectExpr(
            *key, f"page_offset + {page_size} AS page_offset", "page_count", "received"
        )
        .union(requested_walls.selectExpr(*key, "0L", "0L", "0L"))
        .join(pages, page_key, "left_anti")
        .withColumn("status", F.lit("unfinished"))
    )
    first_stop = F.min(
        F.struct("page_offset", "status", "page_count", "received")
    ).alias("end")
    audit = stop_pages.union(gaps).groupBy(*key).agg(first_stop).select(*key, "end.*")
    resume_offset = F.when(F.col("status") == "unfinished", F.col("page_offset"))
    return audit.withColumn("resume_offset", resume_offset).drop("page_offset")


def compute_scan_freshness(
    targets: DataFrame, good_scans: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the last good scan and the number of later scans per (``group_id``, ``method``)."""
    scans = responses.select("method", "scan_id").distinct()
    later_scans = (
        "count(*) OVER (PARTITION BY method ORDER BY scan_id DESC) - 1 AS later_scans"
    )
    scan_lag = scans.selectExpr("method", "scan_id AS last_good_scan_id", later_scans)
    scan_counts = scans.groupBy("method").agg(F.count("*").alias("all_scans"))
    last_good = good_scans.groupBy("group_id", "method").agg(
        F.max("scan_id").alias("last_good_scan_id"),
        F.max_by("run_time", "scan_id").alias("last_good_run_time"),
    )
    last_good = skew_join(last_good, scan_lag, ["method", "last_good_scan_id"])
    target_scans = targets.join(last_good, ["group_id", "method"], "left")
    return skew_join(target_scans, scan_counts, "method", "left").selectExpr(
        "group_id",
        "method",
        "last_good_scan_id",
        "last_good_run_time",
        "coalesce(later_scans, all_scans, 0) AS scans_behind",
    )
