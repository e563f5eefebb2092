"""Merge scan snapshots into stored tables.

A scan covers only some groups, users or posts, so a missing row does not imply a deletion.
Each merge therefore takes a ``scope``: one row, with its ``run_time``, per list that was received
in full. A list in scope is replaced, even by an empty one; all other stored rows are retained, and
snapshot rows outside the scope are ignored. Rows are compared on their full key, which distributes
a large group across all tasks and avoids skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.flatten import get_latest_records
from flocklens.operators.skew import (
    SALTS,
    fits_broadcast,
    anti_join,
    skew_join,
    semi_join,
)
from flocklens.schemas import (
    MEMBERSHIP_KEY,
    POST_KEY,
    REACTION_KEY,
    REACTION_LIST_KEY,
    SUBSCRIPTION_KEY,
    SUBSCRIPTION_SECTION_KEY,
    get_column_names,
)


def compare_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct key with ``in_old`` and ``in_new`` flags, in a single shuffle.

    Key comparison is null-safe. The ``carry`` columns are taken from ``old``.
    """
    tagged_old = old.selectExpr(*key_cols, *carry, "true AS is_old")
    combined = tagged_old.unionByName(
        new.selectExpr(*key_cols, "false AS is_old"), allowMissingColumns=True
    )
    return combined.groupBy(*key_cols).agg(
        F.expr("bool_or(is_old) AS in_old"),
        F.expr("bool_or(NOT is_old) AS in_new"),
        *(F.min(name).alias(name) for name in carry),
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``compare_snapshots`` that exist on only one side."""
    return compare_snapshots(old, new, key_cols).filter("in_old <> in_new")


def _with_status(
    compared: DataFrame,
    scope: DataFrame,
    join_keys: Sequence[str],
    added_label: str,
    removed_label: str,
    salts: int,
) -> DataFrame:
    scope = scope.selectExpr(*join_keys, "run_time", "true AS in_scope")
    status = (
        F.when(~F.col("in_old"), added_label)
        .when(F.expr("in_scope AND NOT in_new"), removed_label)
        .otherwise("kept")
    )
    joined = skew_join(compared, scope, join_keys, "left", salts).filter(
        "in_old OR in_scope"
    )
    return joined.withColumn("status", status)


def _compute_link_statuses(
    compared: DataFrame, scope: DataFrame, join_keys: Sequence[str], salts: int = SALTS
) -> DataFrame:
    key_cols = compared.drop("in_old", "in_new").columns
    classified = _with_status(compared, scope, join_keys, "enter", "exit", salts)
    return classified.selectExpr(
        *key_cols, "status", "if(status = 'kept', NULL, run_time) AS action_dt"
    )


def _compute_link_changes(
    current: DataFrame,
    snapshot: DataFrame,
    scope: DataFrame,
    join_keys: Sequence[str],
    salts: int = SALTS,
) -> DataFrame:
    # A broadcastable scope prefilters without a shuffle. A larger one applies after deduplication.
    if fits_broadcast(scope.select(*join_keys)):
        current = semi_join(current, scope, join_keys)
    changes = _compute_link_statuses(
        diff_snapshots(current, snapshot, current.columns), scope, join_keys, salts
    )
    return changes.filter("status <> 'kept'").withColumnRenamed("status", "action_type")


def merge_members(
    current: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Label each distinct membership 'enter', 'exit' or 'kept'. Non-exits form the updated table."""
    return _compute_link_statuses(
        compare_snapshots(current, snapshot, MEMBERSHIP_KEY), scope, ["group_id"]
    )


def member_changes(
    current: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return enter and exit events for the groups in scope, as growth log rows."""
    return _compute_link_changes(
        current.select(*MEMBERSHIP_KEY), snapshot, scope, ["group_id"]
    )


def merge_subscriptions(
    current: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Label each distinct subscription 'enter', 'exit' or 'kept'; scope is per user and section."""
    compared = compare_snapshots(current, snapshot, SUBSCRIPTION_KEY)
    return _compute_link_statuses(compared, scope, SUBSCRIPTION_SECTION_KEY, salts=1)


def subscription_changes(
    current: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return enter and exit events for the sections in scope, as subscription log rows."""
    current_keys = current.select(*SUBSCRIPTION_KEY)
    return _compute_link_changes(
        current_keys, snapshot, scope, SUBSCRIPTION_SECTION_KEY, salts=1
    )


def merge_rescanned_reactions(
    rescanned: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Label the reactions in scope 'added', 'withdrawn' or 'kept'; scope is per post and kind.

    ``rescanned`` holds the stored reactions in scope. Added reactions use their list's
    ``run_time`` as ``first_seen_dt``; the others keep the stored value.
    """
    compared = compare_snapshots(
        rescanned, snapshot, REACTION_KEY, carry=["first_seen_dt"]
    )
    classified = _with_status(
        compared, scope, REACTION_LIST_KEY, "added", "withdrawn", SALTS
    )
    first_seen_expr = "if(in_old, first_seen_dt, run_time) AS first_seen_dt"
    return classified.selectExpr(*REACTION_KEY, "status", first_seen_expr)


def merge_reactions(
    current: DataFrame, snapshot: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return every reaction with its status. Those not withdrawn form the updated table."""
    out_of_scope = anti_join(current, scope, REACTION_LIST_KEY).withColumn(
        "status", F.lit("kept")
    )
    rescanned = semi_join(current, scope, REACTION_LIST_KEY)
    return merge_rescanned_reactions(rescanned, snapshot, scope).unionByName(
        out_of_scope
    )


def merge_groups(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert each group's latest record; ``status`` is 'inserted', 'updated' or 'unchanged'."""
    values = F.struct("name", "screen_name", "members_count")
    old = current.select("group_id", values.alias("old"))
    new = get_latest_records(snapshot, ["group_id"]).select(
        "group_id", values.alias("new")
    )
    status = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.expr("new IS NULL OR new <=> old"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, "group_id", "full").withColumn(
        "next", F.coalesce("new", "old")
    )
    return merged.select("group_id", "next.*", status.alias("status"))


def merge_posts(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert each post's latest record. Posts missing from the snapshot keep their counters."""
    latest = get_latest_records(snapshot, POST_KEY).select(*get_column_names("posts"))
    return anti_join(current.distinct(), latest, POST_KEY, salts=1).unionByName(latest)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row counting each table version's distinct rows and the rows added and removed."""
    return compare_snapshots(before, after, before.columns).selectExpr(
        "count_if(in_old) AS rows_before",
        "count_if(in_new) AS rows_after",
        "count_if(NOT in_old) AS rows_added",
        "count_if(NOT in_new) AS rows_removed",
    )
