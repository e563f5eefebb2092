"""Track group membership changes as member scans arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flocklens.operators.audits import audit_members
from flocklens.operators.flatten import flatten_members
from flocklens.operators.history import with_previous_scan_id, diff_consecutive_scans
from flocklens.operators.merge import compare_snapshots
from flocklens.operators.ordering import get_last_per_key
from flocklens.operators.skew import anti_join, semi_join
from flocklens.operators.targets import Targets, monitored_groups, parse_target_replies
from flocklens.plans.refresh_steps import MEMBER_BASELINE, MEMBER_REFRESHES
from flocklens.schemas import MEMBERSHIP_KEY
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.streaming.batches import ResponseLog, start_state_stream

_QUERY_NAME = "member_stream"
_AUDITS_TABLE = "member_stream_audits"
_SCAN_KEY = ["group_id", "scan_id"]


def stream_member_changes(
    responses: DataFrame,
    state: StateFolder,
    groups: Targets = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``group_members`` and ``group_growth`` atomically.

    A scan is deferred until it passes its audit, and ignored if a newer complete scan of the group
    finished before it. If a late retry changes an already applied scan, the change log is
    corrected, so results do not depend on batch boundaries. The streamed part of the log is also
    available, with scan ids, as ``member_changes``. After a batch refresh of the same state, the
    stream resumes from the refreshed membership and applies only newer scans.
    """

    def process_batch(txn: StateTransaction, batch: DataFrame) -> None:
        target_replies = parse_target_replies(
            batch,
            "members",
            groups,
            defaults=lambda: monitored_groups(txn["monitored_groups"]),
        )
        _apply_scans(txn, ResponseLog(txn, f"{_QUERY_NAME}_replies", target_replies))

    return start_state_stream(
        responses, state, _QUERY_NAME, process_batch, every, methods=["members"]
    )


def _get_scan_batches(
    response_log: ResponseLog, scans: DataFrame, first_scan: int | None
) -> DataFrame:
    keys = scans.selectExpr("group_id AS key_id", "scan_id")
    return semi_join(
        response_log.replies_since(first_scan), keys, ["key_id", "scan_id"]
    )


def _link_applied_scans(audits: DataFrame) -> DataFrame:
    """Link each applied scan to its predecessor. ``version`` changes whenever either scan does."""
    scan_window = Window.partitionBy("group_id").orderBy("scan_id")
    superseded_at = F.min("finished_at").over(
        scan_window.rowsBetween(1, Window.unboundedFollowing)
    )
    version = F.max("version").over(scan_window.rowsBetween(-1, 0))
    applied = (
        get_last_per_key(audits, _SCAN_KEY, ["version"])
        .filter("is_complete")
        .withColumn("overtaken_at", superseded_at)
        .filter("(overtaken_at < finished_at) IS NOT TRUE")
        .select(*_SCAN_KEY, "run_time", version.alias("version"))
    )
    return with_previous_scan_id(applied)


def _exclude_refreshed_scans(audits: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Exclude scans already applied or superseded as of each group's last batch refresh."""
    refreshes = refreshes.select(
        "group_id", "scan_id", F.col("version").alias("refreshed")
    )
    prior_audits = audits.join(refreshes.drop("scan_id"), "group_id").filter(
        "version < refreshed"
    )
    applied = (
        _link_applied_scans(prior_audits)
        .select(*_SCAN_KEY)
        .union(refreshes.select(*_SCAN_KEY))
    )
    cutoffs = applied.groupBy("group_id").agg(F.max("scan_id").alias("settled"))
    pending = audits.join(cutoffs, "group_id", "left").filter(
        "(scan_id <= settled) IS NOT TRUE"
    )
    return pending.drop("settled")


def _get_links_to_recompute(audits: DataFrame, version: int) -> DataFrame:
    """Return links added, removed or changed in this version, plus their groups' latest links."""
    old = _link_applied_scans(audits.filter(F.col("version") < version))
    new = _link_applied_scans(audits)
    group_window = Window.partitionBy("group_id")
    in_new = F.col("in_new")
    last_scan = F.max(F.when(in_new, F.col("scan_id"))).over(group_window)
    return (
        compare_snapshots(old, new, new.columns)
        .withColumn("is_altered", F.col("in_old") != in_new)
        .withColumn("is_last", in_new & (F.col("scan_id") == last_scan))
        .withColumn("group_altered", F.bool_or("is_altered").over(group_window))
        .filter("is_altered OR (is_last AND group_altered)")
    )


def _apply_scans(txn: StateTransaction, response_log: ResponseLog) -> None:
    """Audit the scans affected by the batch and recompute membership for the changed scan links."""
    affected_scans = response_log.new.selectExpr(
        "key_id AS group_id", "scan_id"
    ).distinct()
    affected_scans = txn.replace("staging_scans", affected_scans)
    audit = audit_members(
        _get_scan_batches(response_log, affected_scans, response_log.first_scan)
    )
    audit = audit.withColumn("version", F.lit(txn.version))
    groups = affected_scans.select("group_id")
    if _AUDITS_TABLE in txn:
        audit = audit.union(txn.lookup(_AUDITS_TABLE, groups))
    txn.replace_keys(_AUDITS_TABLE, audit, groups)

    audits = txn.lookup(_AUDITS_TABLE, groups)
    if MEMBER_REFRESHES in txn:
        audits = _exclude_refreshed_scans(audits, txn.lookup(MEMBER_REFRESHES, groups))
    links = txn.replace("staging_links", _get_links_to_recompute(audits, txn.version))
    first_scan = links.selectExpr("min(least(scan_id, previous_scan_id))").first()[0]
    txn.remember("group_members", MEMBER_BASELINE)
    baseline = txn.lookup(
        MEMBER_BASELINE, links.filter("previous_scan_id IS NULL").select("group_id")
    )

    changed_links = links.filter("is_altered")
    new_links = changed_links.filter("in_new")
    linked_scans = new_links.selectExpr(
        "group_id", "explode(array(scan_id, previous_scan_id)) AS scan_id"
    )
    scanned_members = flatten_members(
        _get_scan_batches(response_log, linked_scans, first_scan)
    )
    changes = diff_consecutive_scans(scanned_members, new_links, baseline)
    txn.replace_keys("member_changes", changes, changed_links.select(*_SCAN_KEY))
    txn.include("group_growth", "member_changes")

    latest_scans = links.filter("is_last")
    members = flatten_members(
        _get_scan_batches(response_log, latest_scans, first_scan)
    ).select(*MEMBERSHIP_KEY)
    members = members.distinct().union(anti_join(baseline, latest_scans, ["group_id"]))
    txn.replace_keys("group_members", members, links.select("group_id"))
