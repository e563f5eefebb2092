"""Membership analytics over the log of enter and exit events.

The log may have duplicate or missing events. Throughout this module, a user is a member at a given
time if their latest event for the group as of that time is an 'enter'; an 'exit' takes precedence
on equal timestamps. Events are first aggregated to one row per user, group and scan, so window
partitions are bounded by the number of scans and never hold an entire group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.times import days, week_start
from flocklens.operators.skew import skew_join, tiled_pairs, with_hot_key_count
from flocklens.schemas import MEMBERSHIP_KEY
from flocklens.sources.scratch import materialize


def log_end(growth: DataFrame) -> Column:
    """Return the latest ``action_dt`` in the log as a scalar subquery."""
    return growth.select(F.max("action_dt")).scalar()


def first_scans(growth: DataFrame) -> DataFrame:
    """Return each group's ``first_scan_dt``, when all existing members were logged as entering."""
    return growth.groupBy("group_id").agg(F.min("action_dt").alias("first_scan_dt"))


def is_inside(as_of: Column | None = None) -> Column:
    """Return an aggregate over a user's events in one group that is true if they are a member."""
    in_range = F.lit(True) if as_of is None else F.col("action_dt") <= as_of
    last_enter, last_exit = (
        F.max(F.when(in_range & (F.col("action_type") == action), F.col("action_dt")))
        for action in ("enter", "exit")
    )
    return F.coalesce(last_enter > last_exit, last_enter.isNotNull())


def _membership_window():
    return Window.partitionBy(*MEMBERSHIP_KEY).orderBy("action_dt")


def _compute_membership_states(growth: DataFrame) -> DataFrame:
    """Flag whether the user ``entered`` and ends up a member (``inside``), per key and timestamp."""
    return growth.groupBy(*MEMBERSHIP_KEY, "action_dt").agg(
        F.expr("bool_or(action_type = 'enter') AS entered"),
        F.expr("bool_and(action_type = 'enter') AS inside"),
    )


def build_membership_intervals(growth: DataFrame) -> DataFrame:
    """Split each logged user-group timeline into half-open intervals ``[since, until)``.

    A null bound means unbounded. ``inside`` is the membership state during the interval, and
    ``next_enter`` is the time of the first 'enter' at or after its end.
    """
    following_window = _membership_window().rowsBetween(1, Window.unboundedFollowing)
    next_enter = F.min(F.when(F.col("entered"), F.col("action_dt"))).over(
        following_window
    )
    states = _compute_membership_states(growth).withColumns(
        {
            "next_dt": F.lead("action_dt").over(_membership_window()),
            "later_enter": next_enter,
            "is_first": F.row_number().over(_membership_window()) == 1,
        }
    )
    intervals_expr = """
        stack(2,
            action_dt, next_dt, inside, later_enter,
            NULL, action_dt, false, if(entered, action_dt, later_enter)
        ) AS (since, until, inside, next_enter)
    """
    intervals = states.selectExpr(*MEMBERSHIP_KEY, "is_first", intervals_expr)
    return intervals.filter("since IS NOT NULL OR is_first").drop("is_first")


def membership_spells(growth: DataFrame) -> DataFrame:
    """Return one row per continuous membership period; ``exited_dt`` is null if it is ongoing."""
    was_member = F.lag("inside", default=False).over(_membership_window())
    transitions = (
        _compute_membership_states(growth)
        .withColumn("was_inside", was_member)
        .filter("inside <> was_inside")
    )
    return (
        transitions.withColumn(
            "exited_dt", F.lead("action_dt").over(_membership_window())
        )
        .filter("inside")
        .withColumn("spell_no", F.row_number().over(_membership_window()))
        .selectExpr(*MEMBERSHIP_KEY, "spell_no", "action_dt AS entered_dt", "exited_dt")
    )


def compute_daily_group_growth(growth: DataFrame) -> DataFrame:
    """Compute daily enters, exits and running size from each group's first day to the log's end."""
    day_window = Window.partitionBy("group_id").orderBy("day")
    active_days = (
        growth.distinct()
        .groupBy("group_id", F.to_date("action_dt").alias("day"))
        .agg(
            F.expr("count_if(action_type = 'enter') AS enters"),
            F.expr("count_if(action_type = 'exit') AS exits"),
        )
        .withColumn("running_size", F.sum(F.expr("enters - exits")).over(day_window))
        .withColumn("quiet_until", F.date_sub(F.lead("day").over(day_window), 1))
        .withColumn(
            "quiet_until", F.coalesce("quiet_until", F.to_date(log_end(growth)))
        )
    )
    all_days = active_days.withColumn(
        "growth_date", F.explode(F.sequence("day", "quiet_until"))
    )
    return all_days.selectExpr(
        "group_id",
        "growth_date",
        "if(growth_date = day, enters, 0) AS enters",
        "if(growth_date = day, exits, 0) AS exits",
        "if(growth_date = day, enters - exits, 0) AS net_change",
        "running_size",
    )


def compute_cohort_retention(growth: DataFrame) -> DataFrame:
    """Compute retention at each full week after joining, per group and weekly cohort.

    Users present in a group's first scan are excluded because their join time is unknown.
    """
    joined_dt = F.min(F.when(F.col("entered"), F.col("action_dt"))).over(
        _membership_window()
    )
    # Each state applies to the weekly checks from its timestamp until just before the next state.
    epsilon = "INTERVAL 1 MICROSECOND"
    week = "INTERVAL 7 DAYS"
    week_bounds = {
        "first_week": F.expr(
            f"int((action_dt - {epsilon} - joined_dt) div {week}) + 1"
        ),
        "last_week": F.expr(
            f"int((least(next_dt - {epsilon}, log_end) - joined_dt) div {week})"
        ),
    }
    intervals = (
        _compute_membership_states(growth)
        .withColumns(
            {
                "joined_dt": joined_dt,
                "next_dt": F.lead("action_dt").over(_membership_window()),
            }
        )
        .withColumn("log_end", log_end(growth))
        .withColumns(week_bounds)
        .filter("first_week <= last_week")
        .groupBy("group_id", "joined_dt", "first_week", "last_week")
        .agg(F.count("*").alias("observed"), F.count_if("inside").alias("retained"))
    )
    return (
        intervals.join(first_scans(growth), "group_id")
        .filter("joined_dt > first_scan_dt")
        .withColumn("weeks_after", F.explode(F.sequence("first_week", "last_week")))
        .groupBy(
            "group_id", week_start("joined_dt").alias("cohort_week"), "weeks_after"
        )
        .agg(F.sum("observed").alias("observed"), F.sum("retained").alias("retained"))
        .withColumn("retention", F.expr("retained / observed"))
    )


def compute_group_migration(growth: DataFrame, within_days: int = 7) -> DataFrame:
    """Count users who left one group and entered another within ``within_days``, per group pair.

    Exits and entries are joined on user and exit time, after filtering entries to the time window.
    The join therefore produces only actual migrations, however many groups a user has been in.
    """
    actions = materialize(
        skew_join(growth.distinct(), first_scans(growth), "group_id")
        .filter("action_type = 'exit' OR action_dt > first_scan_dt")
        .groupBy(*MEMBERSHIP_KEY, F.expr("action_type = 'exit' AS is_exit"))
        .agg(F.sort_array(F.collect_list("action_dt")).alias("times"))
    )
    is_exit = F.col("is_exit")
    exits = actions.filter("is_exit")

    def filter_matched_exits(exit_times: str, enter_times: str) -> Column:
        """Return the exit times that are followed by an entry within ``within_days``."""
        return F.filter(
            exit_times,
            lambda exit_dt: F.exists(
                enter_times, lambda t: t.between(exit_dt, exit_dt + days(within_days))
            ),
        )

    exit_times = (
        exits.select("user_id", F.explode("times").alias("time"))
        .groupBy("user_id")
        .agg(F.collect_set("time").alias("exit_times"))
    )
    exit_keys = F.when(is_exit, F.col("times")).otherwise(
        filter_matched_exits("exit_times", "times")
    )
    keyed_actions = materialize(
        skew_join(actions, exit_times, "user_id", salts=1)
        .select(*actions.columns, F.explode(exit_keys).alias("left_at"))
        .withColumn("occasion", F.struct("user_id", "left_at"))
    )
    item = F.struct("group_id", "times", "left_at")
    # Count only a user's first migration for each pair of groups.
    is_first = F.col("left.left_at") == F.array_min(
        filter_matched_exits("left.times", "right.times")
    )
    migrations = (
        tiled_pairs(
            with_hot_key_count(keyed_actions, "occasion"),
            "occasion",
            item,
            is_exit,
            ~is_exit,
        )
        .filter((F.col("left.group_id") != F.col("right.group_id")) & is_first)
        .selectExpr(
            "left.group_id AS from_group_id", "right.group_id AS to_group_id", "copies"
        )
        .groupBy("from_group_id", "to_group_id")
        .agg(F.sum("copies").alias("movers"))
    )
    leaver_counts = exits.groupBy(F.col("group_id").alias("from_group_id")).count()
    return skew_join(migrations, leaver_counts, "from_group_id").selectExpr(
        *migrations.columns, "movers / count AS share_of_leavers"
    )


def detect_mass_exits(
    growth: DataFrame, lookback_days: int = 14, min_exits: int = 10, factor: int = 5
) -> DataFrame:
    """Return the days when a group's exits exceed ``factor`` times its trailing daily average."""
    group_window = Window.partitionBy("group_id")
    lookback_window = group_window.orderBy(F.unix_date("exit_date")).rangeBetween(
        -lookback_days, -1
    )
    leaver_id = F.when(F.col("action_type") == "exit", F.col("user_id"))
    exits = F.col("exits")
    prior_exits = F.col("prior_exits")
    return (
        growth.groupBy("group_id", F.to_date("action_dt").alias("exit_date"))
        .agg(F.count_distinct(leaver_id).alias("exits"))
        .withColumn(
            "prior_exits", F.coalesce(F.sum("exits").over(lookback_window), F.lit(0))
        )
        .withColumn(
            "days_known", F.datediff("exit_date", F.min("exit_date").over(group_window))
        )
        .filter(F.col("days_known") >= lookback_days)
        .filter((exits >= min_exits) & (lookback_days * exits > factor * prior_exits))
        .withColumn("times_usual", F.try_divide(lookback_days * exits, prior_exits))
        .drop("days_known")
    )


def reconcile_growth_log(growth: DataFrame, members: DataFrame) -> DataFrame:
    """Return mismatches between the log and the members table, classified in ``problem``."""
    mismatch_type = (
        F.when(F.col("last_action_dt").isNull(), "never_logged")
        .when(F.col("is_stored"), "stored_after_exit")
        .otherwise("not_stored")
    )
    return (
        growth.unionByName(members, allowMissingColumns=True)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.expr("bool_or(action_dt IS NULL) AS is_stored"),
            is_inside().alias("is_inside"),
            F.max("action_dt").alias("last_action_dt"),
        )
        .filter("is_stored <> is_inside")
        .select(*MEMBERSHIP_KEY, mismatch_type.alias("problem"), "last_action_dt")
    )


def compute_group_totals(members: DataFrame, growth: DataFrame) -> DataFrame:
    """Count distinct members, enter events and exit events for each group in either table."""
    return (
        growth.unionByName(members.distinct(), allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            F.expr("count_if(action_type IS NULL) AS members"),
            F.expr("count_if(action_type = 'enter') AS enter_rows"),
            F.expr("count_if(action_type = 'exit') AS exit_rows"),
        )
    )


def enrich_log_with_membership(growth: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate the log, adding each row's count (``copies``) and current ``is_member`` flag."""
    current_members = members.select(
        *MEMBERSHIP_KEY, F.lit(True).alias("is_member")
    ).distinct()
    events = growth.groupBy(*growth.columns).agg(F.count("*").alias("copies"))
    return events.join(current_members, MEMBERSHIP_KEY, "left").fillna(
        False, ["is_member"]
    )
