"""Data quality reports for the scans and the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators import audits, growth, targets, walls
from flocklens.operators.flatten import extract_reaction_pages
from flocklens.operators.replies import parse_replies
from flocklens.schemas import PAGE_SIZE
from flocklens.sources.outputs import save
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.tables import open_tables


def audit_member_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each member scan's distinct user count against the count declared by the API."""
    responses = open_tables(spark, data_dir)["responses"]
    audit = audits.audit_members(parse_replies(responses, "members")).drop(
        "run_time", "finished_at"
    )
    full_audit = audits.add_unreadable_scans(audit, responses, "members", "group_id")
    return full_audit.fillna(0, ["batches", "distinct_members"])


def audit_wall_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each wall scan covered the ten-day lookback, or report its resume offset."""
    responses = open_tables(spark, data_dir)["responses"]
    wall_responses = responses.filter("method = 'wall' AND key_id IS NOT NULL")
    requested_scans = wall_responses.selectExpr(
        "scan_id", "key_id AS wall_id"
    ).distinct()
    return audits.audit_wall_paging(parse_replies(responses, "wall"), requested_scans)


def profile_member_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each member batch to help diagnose why a scan failed its audit."""
    responses = open_tables(spark, data_dir)["responses"]
    return audits.member_batch_profile(parse_replies(responses, "members"))


def audit_photo_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each photo listing's length against the count declared by the API."""
    responses = open_tables(spark, data_dir)["responses"]
    audit = audits.audit_photos(parse_replies(responses, "photos"))
    full_audit = audits.add_unreadable_scans(audit, responses, "photos", "owner_id")
    return full_audit.fillna(0, ["received", "distinct_photos"])


def audit_reaction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each post's received likes and reposts against the counts declared by the API."""
    pages = extract_reaction_pages(
        parse_replies(open_tables(spark, data_dir)["responses"], "reactions")
    )
    metric_cols = [
        "page_count",
        "distinct_actors",
        "declared_count",
        "is_gapless",
        "shortfall",
    ]
    return audits.audit_reactions(pages).select(*audits.SCANNED_LIST, *metric_cols)


def reaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct likes and reposts that each scan collected on each wall."""
    replies = parse_replies(open_tables(spark, data_dir)["responses"], "reactions")
    return audits.compute_reaction_totals(extract_reaction_pages(replies))


def missing_pages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the member, photo and reaction pages still to be fetched to ``work_list``."""
    out_dir = out_dir or new_scratch_path(spark, "gaps")
    responses = open_tables(spark, data_dir)["responses"]
    page_exprs = [
        "method",
        "scan_id",
        "key_id",
        "count",
        "page_offset",
        "page_offset AS offset",
    ]
    members = parse_replies(responses, "members").selectExpr(*page_exprs, "last_offset")
    photos = parse_replies(responses, "photos").selectExpr(*page_exprs)
    reactions = extract_reaction_pages(
        parse_replies(responses, "reactions")
    ).selectExpr(
        "'reactions' AS method", "wall_id AS key_id", "* EXCEPT (wall_id, items)"
    )
    pages = materialize(
        members.unionByName(photos, allowMissingColumns=True)
        .unionByName(reactions, allowMissingColumns=True)
        .withColumn("last_offset", F.coalesce("last_offset", "offset"))
    )
    page_sizes = F.map_from_arrays(
        F.lit(list(PAGE_SIZE)), F.lit(list(PAGE_SIZE.values()))
    )
    listing_key = ["method", "scan_id", "key_id", "kind", "post_id"]
    gaps = audits.find_missing_pages(pages, listing_key, page_sizes[F.col("method")])
    return save(gaps, f"{out_dir}/work_list")


def scan_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag, in scans, of each monitored group's member and wall data."""
    tables = open_tables(spark, data_dir)
    config = tables["monitored_groups"]
    responses = tables["responses"]
    monitored_targets = (
        targets.monitored_groups(config)
        .selectExpr("group_id", "'members' AS method")
        .union(targets.get_default_walls(config).selectExpr("-wall_id", "'wall'"))
    )
    complete_scans = audits.audit_members(parse_replies(responses, "members")).filter(
        "is_complete"
    )
    first_pages = parse_replies(responses.filter("page_offset = 0"), "wall")
    valid_scans = complete_scans.selectExpr(
        "group_id", "'members' AS method", "scan_id", "run_time"
    ).union(first_pages.selectExpr("-key_id", "method", "scan_id", "run_time"))
    return audits.compute_scan_freshness(monitored_targets, valid_scans, responses)


def reconcile_growth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find memberships where the growth log does not match the member table."""
    tables = open_tables(spark, data_dir)
    return growth.reconcile_growth_log(tables["group_growth"], tables["group_members"])


def reconcile_post_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are missing or whose counters do not match their stored reactions."""
    tables = open_tables(spark, data_dir)
    return walls.reconcile_post_counters(tables["posts"], tables["reactions"])


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's stored members and growth log rows as a post-refresh check."""
    tables = open_tables(spark, data_dir)
    return growth.compute_group_totals(tables["group_members"], tables["group_growth"])


def wall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wall's stored posts and reactions as a post-refresh check."""
    tables = open_tables(spark, data_dir)
    return walls.compute_wall_totals(tables["posts"], tables["reactions"])
