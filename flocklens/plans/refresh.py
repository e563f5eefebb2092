"""Jobs that refresh the stored tables from landed scans.

Each job commits one new version to the state directory ``state_dir`` and returns a lazily
evaluated report. Jobs are idempotent, and an interrupted job resumes when it is rerun. Set
``first_scan`` to skip older scans in an incremental run.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens import HOME_GROUP_ID
from flocklens.functions.times import EPOCH, DateLike, moment
from flocklens.operators import audience, flatten, merge
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import semi_join
from flocklens.operators.targets import Targets
from flocklens.operators.walls import with_reaction_counts
from flocklens.plans import refresh_steps
from flocklens.schemas import POST_KEY, get_column_names
from flocklens.sources.sql import select_audience
from flocklens.sources.state import StateTransaction, StateFolder, Steps
from flocklens.sources.tables import Tables

# Number of most subscribed groups to refresh metadata for, in routine and audience extension runs.
ROUTINE_GROUPS = 200_000
EXTENSION_GROUPS = 20_000

CYCLE_JOBS = ("members", "subscriptions", "groups", "walls")
STATE = (
    "group_members",
    "group_growth",
    "subscriptions",
    "group_info",
    "posts",
    "reactions",
)
_JOB_OF = {
    "group_members": "members",
    "group_growth": "members",
    "subscriptions": "subscriptions",
    "group_info": "groups",
    "posts": "walls",
    "reactions": "walls",
}
_NEVER_REPEATED = {"group_info", "reactions"}
# These tables are deduplicated on first write, so the stored copy is counted without distinct().
_STORED_DISTINCT = {"group_members", "subscriptions"}


def refresh_members(
    spark: SparkSession,
    data_dir: str,
    *,
    groups: Targets = None,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply each group's latest complete member scan and log the enter and exit events.

    ``groups`` defaults to the monitored groups. A scan that fails its audit is recorded in table
    ``members_audit`` and removes no members. Returns every membership with its ``status``.
    """
    steps = refresh_steps.build_member_steps(lambda run: groups)
    run = StateFolder(spark, state_dir, data_dir, first_scan).apply(
        "members", steps, groups
    )
    scope = refresh_steps.get_member_scope(run)
    return merge.merge_members(
        run.before["group_members"], run["staging_members"], scope
    )


def _make_member_selector(group_id: int) -> Callable[[StateTransaction], DataFrame]:
    return lambda run: audience.seed_members(run["group_members"], group_id)


def refresh_subscriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    users_view: str | None = None,
    home_group: int = HOME_GROUP_ID,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Update the groups and users that an audience follows, and log the changes.

    The audience is the ``user_id`` column of the table or view ``users_view``, defaulting to the
    home group's members. Changes are appended to ``subscription_changes``. Returns every
    subscription with its ``status``.
    """
    users = select_audience(spark, users_view) if users_view else None
    steps = refresh_steps.build_subscription_steps(
        (lambda run: users) if users_view else _make_member_selector(home_group)
    )
    state = StateFolder(spark, state_dir, data_dir, first_scan)
    run = state.apply("subscriptions", steps, (users, home_group))
    staged = run["staging_subscriptions"], run["staging_sections"]
    return merge.merge_subscriptions(run.before["subscriptions"], *staged)


def refresh_group_info(
    spark: SparkSession,
    data_dir: str,
    *,
    max_groups: int = ROUTINE_GROUPS,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the names and sizes of the most subscribed groups, and return each group's status."""
    steps = refresh_steps.build_group_steps(max_groups)
    run = StateFolder(spark, state_dir, data_dir, first_scan).apply(
        "groups", steps, max_groups
    )
    return merge.merge_groups(run.before["group_info"], run["staging_groups"])


def refresh_walls(
    spark: SparkSession,
    data_dir: str,
    *,
    walls: Targets = None,
    tz: str = "UTC",
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Update each wall's posts from the last ten days, along with their likes and reposts.

    ``walls`` holds signed ids and defaults to the monitored walls. A reaction list with a gap is
    recorded in table ``reactions_audit`` and skipped. Returns every post with a ``refreshed`` flag
    and its current reaction counts.
    """
    steps = refresh_steps.build_wall_steps(walls, tz)
    run = StateFolder(spark, state_dir, data_dir, first_scan).apply(
        "walls", steps, (walls, tz)
    )
    refreshed = run["staging_posts"].selectExpr(*POST_KEY, "true AS refreshed")
    posts = (
        run["posts"]
        .distinct()
        .join(refreshed, POST_KEY, "left")
        .fillna(False, ["refreshed"])
    )
    return with_reaction_counts(posts, run["reactions"])


def merge_reactions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Apply the latest gapless reaction lists of every rescanned post, regardless of its age.

    Returns every reaction with its status (added, withdrawn or kept) and first-seen timestamp.
    """

    def stage(run: StateTransaction) -> None:
        pages = flatten.extract_reaction_pages(
            parse_replies(run["responses"], "reactions")
        )
        refresh_steps.stage_reactions(run, pages)

    steps = {
        "stage_reactions": stage,
        "merge_reactions": refresh_steps.merge_staged_reactions,
    }
    run = StateFolder(spark, state_dir, data_dir, first_scan).apply("reactions", steps)
    scope = refresh_steps.get_reaction_scope(run)
    return merge.merge_reactions(
        run.before["reactions"], run["staging_reactions"], scope
    )


def build_audience_extension_steps(home_group: int, run_time: DateLike | None) -> Steps:
    """Build the steps for ``extend_audience``."""
    run_key = ["seed_group", "run_time"]

    def write_similar_groups(run: StateTransaction) -> None:
        run_ts = (
            moment(run_time)
            if run_time
            else F.coalesce(F.max("run_time"), moment(EPOCH))
        )
        current_run = run["responses"].agg(F.lit(home_group).cast("bigint"), run_ts)
        current_run = run.replace("staging_run", current_run.toDF(*run_key))
        similar_groups = audience.extend_groups(
            run["group_members"], run["subscriptions"], run["group_info"], home_group
        )
        key_cols = {name: current_run.select(name).scalar() for name in run_key}
        run.replace_keys(
            "similar_group_runs", similar_groups.withColumns(key_cols), current_run
        )

    def read_similar_groups(run: StateTransaction) -> DataFrame:
        # Filter by the current run key rather than the latest recorded run, so that an empty run
        # does not fall back to another run's results.
        return semi_join(run["similar_group_runs"], run["staging_run"], run_key)

    def write_user_scores(run: StateTransaction) -> None:
        run.replace(
            "user_scores",
            audience.score_users(run["group_members"], read_similar_groups(run)),
        )

    return {
        **refresh_steps.build_member_steps(lambda run: [home_group], "home_members"),
        **refresh_steps.build_subscription_steps(_make_member_selector(home_group)),
        **refresh_steps.build_group_steps(EXTENSION_GROUPS),
        "find_similar_groups": write_similar_groups,
        **refresh_steps.build_member_steps(
            lambda run: read_similar_groups(run).select("group_id")
        ),
        "score_users": write_user_scores,
    }


def extend_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    run_time: DateLike | None = None,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Find and score prospects for the home group, refreshing each input before it is used.

    Refreshes the home group's members, their subscriptions and the top groups' sizes; records the
    similar groups in ``similar_group_runs`` under ``run_time``, which defaults to the latest
    scan's run time; refreshes those groups' members; and stores and returns their ``user_scores``.
    """
    steps = build_audience_extension_steps(home_group, run_time)
    state = StateFolder(spark, state_dir, data_dir, first_scan)
    return state.apply("extension", steps, (home_group, run_time))["user_scores"]


def _get_before_after_rows(
    run: StateTransaction, table: str, jobs: Sequence[str]
) -> list[DataFrame]:
    """Return the rows the run removed from and wrote to a table, as staged by its job."""
    job = _JOB_OF[table]
    columns = get_column_names(table)
    if job not in jobs:
        return [run[table].limit(0)] * 2
    if job in ("members", "subscriptions"):
        changes = run[f"staging_{job}_changes"]
        return [
            changes.filter(F.col("action_type") == action).select(*columns)
            for action in ("exit", "enter")
        ]
    old_rows = run[f"staging_old_{table}"]
    new_rows = run[f"staging_new_{table}"]
    # Wall items with a null id cannot be looked up as posts, so exclude them from the count.
    return [
        old_rows,
        new_rows.dropna(subset=POST_KEY) if table == "posts" else new_rows,
    ]


def _fingerprint_table(tables: Tables, table: str) -> str:
    """Return a hash of a table's storage layout, which is stable until the table changes."""
    return sha256(repr(tables.folders(table)).encode()).hexdigest()


def _count_merge_changes(
    run: StateTransaction, table: str, jobs: Sequence[str], whole: bool
) -> DataFrame:
    """Count added and removed rows. With ``whole``, ``rows_before`` covers the full table."""
    changes = merge.count_changes(*_get_before_after_rows(run, table, jobs))
    if not whole:
        return changes
    if table in _STORED_DISTINCT and run.before.locations[table].is_input:
        rows_after = run[table].select(F.count("*")).scalar()
        return changes.withColumn(
            "rows_before", rows_after - F.expr("rows_added - rows_removed")
        )
    stored = (
        run.before[table] if table in _NEVER_REPEATED else run.before[table].distinct()
    )
    return changes.withColumn("rows_before", stored.select(F.count("*")).scalar())


def _count_growth_log_changes(run: StateTransaction, whole: bool) -> DataFrame:
    """Count growth log changes like ``_count_merge_changes``, in a single pass.

    The log is append-only but may contain duplicate rows.
    """
    min_run_time = (
        refresh_steps.get_member_scope(run).select(F.min("run_time")).first()[0]
    )
    is_recent = (
        F.col("action_dt") >= moment(min_run_time) if min_run_time else F.lit(False)
    )
    stored = run.before["group_growth"]
    appended = run["staging_members_changes"].filter(is_recent)
    changes = merge.count_changes(
        stored if whole else stored.filter(is_recent), appended
    )
    return changes.withColumn("rows_removed", F.lit(0).cast("bigint"))


def _count_changes(run: StateTransaction, table: str, jobs: Sequence[str]) -> DataFrame:
    """Build a table's ``cycle_history`` row.

    A full count runs only if no earlier cycle recorded the table's pre-run fingerprint.
    """
    prior_counts = None
    if "cycle_history" in run:
        prior_counts = (
            run["cycle_history"]
            .filter(F.col("layout") == _fingerprint_table(run.before, table))
            .first()
        )
    if table == "group_growth" and "members" in jobs:
        changes = _count_growth_log_changes(run, whole=not prior_counts)
    else:
        changes = _count_merge_changes(run, table, jobs, whole=not prior_counts)
    if prior_counts:
        changes = changes.withColumn(
            "rows_before", F.lit(prior_counts.rows_after).cast("bigint")
        )
    changes = changes.withColumn(
        "rows_after", F.expr("rows_before + rows_added - rows_removed")
    )
    fingerprint = F.lit(_fingerprint_table(run, table)).alias("layout")
    return changes.select(F.lit(table).alias("table_name"), "*", fingerprint)


def build_cycle_steps(jobs: Sequence[str], home_group: int = HOME_GROUP_ID) -> Steps:
    """Build the selected jobs' steps in ``CYCLE_JOBS`` order, then a step to record row counts."""
    if unknown := set(jobs) - set(CYCLE_JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {CYCLE_JOBS}")
    steps_by_job = {
        "members": refresh_steps.build_member_steps(lambda run: None),
        "subscriptions": refresh_steps.build_subscription_steps(
            _make_member_selector(home_group)
        ),
        "groups": refresh_steps.build_group_steps(ROUTINE_GROUPS, tracked=True),
        "walls": refresh_steps.build_wall_steps(None, tracked=True),
    }
    selected_jobs = [job for job in CYCLE_JOBS if job in jobs]

    def record_history(run: StateTransaction) -> None:
        for table in STATE:
            run.adopt(table)
        counts = [_count_changes(run, table, jobs) for table in STATE]
        metadata_cols = {
            "version": F.lit(run.version),
            "jobs": F.lit(" ".join(selected_jobs)),
        }
        run.append(
            "cycle_history", reduce(DataFrame.union, counts).withColumns(metadata_cols)
        )

    steps = {
        name: step for job in selected_jobs for name, step in steps_by_job[job].items()
    }
    return {**steps, "record": record_history}


def run_refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    jobs: Sequence[str] = CYCLE_JOBS,
    home_group: int = HOME_GROUP_ID,
    first_scan: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the refresh jobs, each on the previous jobs' output, and commit the result atomically.

    The inputs are validated against their declared schemas before anything is written. Returns the
    number of distinct rows added and removed per table, also recorded in table ``cycle_history``.
    """
    steps = build_cycle_steps(jobs, home_group)
    state = StateFolder(spark, state_dir, data_dir, first_scan)
    state.current().check(["responses", "monitored_groups", *STATE])
    run = state.apply("cycle", steps, home_group)
    cycle_counts = run["cycle_history"].filter(F.col("version") == run.version)
    return cycle_counts.drop("layout", "version", "jobs")
