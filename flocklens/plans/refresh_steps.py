"""Step definitions for the refresh jobs.

Every refresh first *stages* the landed scan data, and then merges from the staging tables only.
A restarted run therefore resumes with the same snapshot as the interrupted run, even if more data
has landed since.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators import audits, flatten, merge, targets
from flocklens.operators.audience import group_popularity, top_groups
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import semi_join
from flocklens.operators.walls import filter_reactions_by_posts
from flocklens.schemas import (
    MEMBERSHIP_KEY,
    POST_KEY,
    REACTION_KEY,
    REACTION_LIST_KEY,
    SUBSCRIPTION_KEY,
    SUBSCRIPTION_SECTION_KEY,
)
from flocklens.sources.scratch import materialize
from flocklens.sources.state import StateTransaction, Steps

log = logging.getLogger(__name__)

# Each group's last batch refresh and the resulting members. The member stream resumes from these.
MEMBER_REFRESHES = "member_refreshes"
MEMBER_BASELINE = "member_stream_baseline"


def _log_failures(
    run: StateTransaction, table: str, condition: str, description: str
) -> None:
    if failure_count := run[table].filter(condition).count():
        log.warning(
            "%d %s and were not applied; see table %s",
            failure_count,
            description,
            table,
        )


def _merge_by_keys(
    run: StateTransaction,
    table: str,
    keys: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    tracked: bool,
) -> None:
    """Replace the rows matching ``keys`` with the result of applying ``merge_fn`` to them.

    If ``tracked`` is set, the old and new rows are written to ``staging_old_<table>`` and
    ``staging_new_<table>``, so they can be compared without reading the table again.
    """

    def stage_if_tracked(side: str, df: DataFrame) -> DataFrame:
        return run.replace(f"staging_{side}_{table}", df) if tracked else df

    old_rows = stage_if_tracked("old", run.lookup(table, keys))
    run.replace_keys(table, stage_if_tracked("new", merge_fn(old_rows)), keys)


def get_member_scope(run: StateTransaction, name: str = "members") -> DataFrame:
    """Return the groups that a staged member refresh replaces."""
    return run[f"staging_{name}_scans"]


def build_member_steps(
    select_groups: Callable[[StateTransaction], targets.Targets], name: str = "members"
) -> Steps:
    """Build steps to audit and stage member scans, log enter and exit events, and merge members.

    ``name`` namespaces the steps and staging tables when a run has multiple member refreshes.
    """
    staging = f"staging_{name}"
    audit_table = f"{name}_audit"

    def stage(run: StateTransaction) -> None:
        target_args = select_groups(run), lambda: targets.monitored_groups(
            run["monitored_groups"]
        )
        responses = targets.restrict_to_targets(
            run["responses"].drop("body"), "key_id", *target_args
        )
        batches = materialize(
            targets.parse_target_replies(run["responses"], "members", *target_args)
        )
        audit = audits.audit_members(batches)
        run.replace(
            audit_table,
            audits.add_unreadable_scans(audit, responses, "members", "group_id"),
        )
        _log_failures(
            run, audit_table, "NOT is_complete", "member scans failed their audit"
        )
        run.replace(f"{staging}_scans", audits.latest_complete_scans(run[audit_table]))
        scans = get_member_scope(run, name).withColumnRenamed("group_id", "key_id")
        latest_batches = semi_join(batches, scans, ["key_id", "scan_id"])
        run.replace(
            staging,
            flatten.flatten_members(latest_batches).select(*MEMBERSHIP_KEY).distinct(),
        )

    def log_changes(run: StateTransaction) -> None:
        changes = merge.member_changes(
            run["group_members"], run[staging], get_member_scope(run, name)
        )
        run.append_as("group_growth", changes, f"{staging}_changes")

    def merge_staged(run: StateTransaction) -> None:
        applied_scans = get_member_scope(run, name).withColumn(
            "version", F.lit(run.version)
        )
        groups = applied_scans.select("group_id")
        run.replace_keys("group_members", run[staging], groups)
        run.replace_keys(MEMBER_REFRESHES, applied_scans, groups)
        if MEMBER_BASELINE in run:
            run.replace_keys(MEMBER_BASELINE, run[staging], groups)

    return {
        f"stage_{name}": stage,
        f"log_{name}": log_changes,
        f"merge_{name}": merge_staged,
    }


def build_subscription_steps(
    select_users: Callable[[StateTransaction], DataFrame],
) -> Steps:
    """Build steps to stage selected users' latest sections, log changes and merge subscriptions."""

    def stage(run: StateTransaction) -> None:
        sections = flatten.extract_subscription_sections(
            parse_replies(run["responses"], "subscriptions")
        )
        user_sections = semi_join(sections, select_users(run), ["user_id"], salts=1)
        latest_sections = run.replace(
            "staging_sections",
            flatten.get_latest_records(user_sections, SUBSCRIPTION_SECTION_KEY),
        )
        subscriptions = flatten.flatten_subscriptions(
            latest_sections.withColumn("items", F.array_distinct("items"))
        )
        run.replace("staging_subscriptions", subscriptions.select(*SUBSCRIPTION_KEY))

    def log_changes(run: StateTransaction) -> None:
        changes = merge.subscription_changes(
            run["subscriptions"], run["staging_subscriptions"], run["staging_sections"]
        )
        run.append_as("subscription_changes", changes, "staging_subscriptions_changes")

    def merge_staged(run: StateTransaction) -> None:
        sections = run["staging_sections"].select(*SUBSCRIPTION_SECTION_KEY)
        run.replace_keys("subscriptions", run["staging_subscriptions"], sections)

    return {
        "stage_subscriptions": stage,
        "log_subscriptions": log_changes,
        "merge_subscriptions": merge_staged,
    }


def build_group_steps(max_groups: int, tracked: bool = False) -> Steps:
    """Build steps to stage and upsert metadata for the most subscribed groups."""

    def stage(run: StateTransaction) -> None:
        entries = flatten.flatten_groups(parse_replies(run["responses"], "groups"))
        popular_groups = top_groups(group_popularity(run["subscriptions"]), max_groups)
        run.replace(
            "staging_groups", semi_join(entries, popular_groups, ["group_id"], salts=1)
        )

    def merge_staged(run: StateTransaction) -> None:
        def merge_fn(stored: DataFrame) -> DataFrame:
            return merge.merge_groups(stored, run["staging_groups"]).drop("status")

        _merge_by_keys(
            run,
            "group_info",
            run["staging_groups"].select("group_id"),
            merge_fn,
            tracked,
        )

    return {"stage_groups": stage, "merge_groups": merge_staged}


def _get_staged_reaction_lists(run: StateTransaction) -> DataFrame:
    return run["staging_reaction_lists"]


def get_reaction_scope(run: StateTransaction) -> DataFrame:
    """Return the reaction lists that a staged refresh replaces."""
    return _get_staged_reaction_lists(run).select(
        *flatten.reaction_list_columns(), "run_time"
    )


def stage_reactions(run: StateTransaction, pages: DataFrame) -> None:
    """Audit the reaction pages and stage the latest gapless list for each post and kind."""
    pages = materialize(pages)
    run.replace("reactions_audit", audits.check_reaction_list_completeness(pages))
    _log_failures(run, "reactions_audit", "NOT is_gapless", "reaction lists have gaps")
    run.replace(
        "staging_reaction_lists", audits.latest_gapless_lists(run["reactions_audit"])
    )
    latest_pages = semi_join(
        pages, _get_staged_reaction_lists(run), audits.SCANNED_LIST, salts=1
    )
    run.replace(
        "staging_reactions",
        flatten.flatten_reactions(latest_pages).select(*REACTION_KEY),
    )


def merge_staged_reactions(run: StateTransaction, tracked: bool = False) -> None:
    """Merge the staged reaction lists without comparing or rewriting other posts' reactions."""
    scope = get_reaction_scope(run)

    def merge_fn(stored: DataFrame) -> DataFrame:
        merged = merge.merge_rescanned_reactions(
            stored, run["staging_reactions"], scope
        )
        return merged.filter("status <> 'withdrawn'").drop("status")

    _merge_by_keys(
        run, "reactions", scope.select(*REACTION_LIST_KEY), merge_fn, tracked
    )


def build_wall_steps(
    walls: targets.Targets, tz: str = "UTC", tracked: bool = False
) -> Steps:
    """Build steps to stage and merge each wall's recent posts and their reactions."""

    def stage(run: StateTransaction) -> None:
        target_args = walls, lambda: targets.get_default_walls(run["monitored_groups"])
        wall_pages = materialize(
            targets.parse_target_replies(run["responses"], "wall", *target_args)
        )
        scanned_posts = flatten.flatten_posts(
            flatten.filter_latest_scans(wall_pages), tz
        )
        recent_posts = flatten.filter_recent_posts(scanned_posts, tz=tz)
        posts = run.replace(
            "staging_posts", flatten.get_latest_records(recent_posts, POST_KEY)
        )
        replies = targets.parse_target_replies(
            run["responses"], "reactions", *target_args
        )
        pages = flatten.extract_reaction_pages(replies).select(
            "*", *flatten.reaction_list_columns()
        )
        stage_reactions(run, filter_reactions_by_posts(pages, posts, same=["scan_id"]))

    def merge_posts(run: StateTransaction) -> None:
        merge_fn = partial(merge.merge_posts, snapshot=run["staging_posts"])
        _merge_by_keys(
            run, "posts", run["staging_posts"].select(*POST_KEY), merge_fn, tracked
        )

    return {
        "stage_walls": stage,
        "merge_posts": merge_posts,
        "merge_reactions": partial(merge_staged_reactions, tracked=tracked),
    }
