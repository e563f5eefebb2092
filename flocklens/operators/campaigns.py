"""Performance analysis and audience selection for group invitation campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.times import days, follows_within, hours_between
from flocklens.operators.growth import is_inside, log_end
from flocklens.operators.ordering import (
    compute_exact_median,
    with_row_number,
    with_rank,
    with_running_total,
)
from flocklens.operators.skew import skew_join
from flocklens.sources.scratch import materialize

# A group entry is attributed to a send if it occurs within this many days after the send.
CONVERSION_WINDOW_DAYS = 14


def get_group_entries(growth: DataFrame, group_id: int) -> DataFrame:
    """Return ``user_id`` and ``action_dt`` of the group's enter events, including duplicates."""
    is_entry = (F.col("group_id") == group_id) & (F.col("action_type") == "enter")
    return growth.filter(is_entry).select("user_id", "action_dt")


def get_campaign_audience(lists: DataFrame, list_name: str) -> DataFrame:
    """Return the users on the list named exactly ``list_name``, including duplicates."""
    return lists.filter(F.col("list_name") == list_name).select("user_id")


def get_campaign_entries(
    growth: DataFrame, audience: DataFrame, group_id: int
) -> DataFrame:
    """Return the group's enter events for users in the audience, regardless of event time.

    The join on ``user_id`` is many-to-many. Both sides are pre-aggregated and the number of
    matches is stored in ``copies``, so heavily duplicated users do not cause row explosion.
    """
    audience_counts = audience.groupBy("user_id").agg(F.count("*").alias("listed"))
    entries = (
        get_group_entries(growth, group_id).groupBy("user_id", "action_dt").count()
    )
    return entries.join(audience_counts, "user_id").selectExpr(
        "user_id", "action_dt", "count * listed AS copies"
    )


def attribute_entries(entries: DataFrame, user_scores: DataFrame) -> DataFrame:
    """Attribute each entry to the user's source group. Unscored users get nulls."""
    source_groups = user_scores.select(
        "user_id", "best_group_id", "best_k", "best_cnt_users"
    )
    return entries.join(source_groups, "user_id", "left")


def compute_conversion_by_group(attributed: DataFrame) -> DataFrame:
    """Compute the conversion rate (entries / audience size) per source group and affinity."""
    return (
        attributed.groupBy("best_group_id", "best_k")
        .agg(
            F.sum("copies").alias("entries"), F.max("best_cnt_users").alias("audience")
        )
        .withColumn("conversion", F.try_divide("entries", "audience"))
    )


def rank_by_affinity(conversion: DataFrame) -> DataFrame:
    """Add ``k_rank``, the rank by descending ``best_k`` with nulls last."""
    return with_rank(conversion, [F.desc_nulls_last("best_k")], "k_rank")


def campaign_report(
    lists: DataFrame,
    growth: DataFrame,
    user_scores: DataFrame,
    list_name: str,
    group_id: int,
) -> DataFrame:
    """Report a list's conversion and affinity rank per source group, highest conversion first."""
    entries = get_campaign_entries(
        growth, get_campaign_audience(lists, list_name), group_id
    )
    report = rank_by_affinity(
        compute_conversion_by_group(attribute_entries(entries, user_scores))
    )
    return report.orderBy(
        F.desc_nulls_last("conversion"),
        F.asc_nulls_last("best_group_id"),
        F.asc_nulls_last("best_k"),
    )


def filter_valid_sends(lists: DataFrame) -> DataFrame:
    """Return the sends with non-null ``list_name``, ``user_id`` and ``sent_dt``."""
    return lists.select("list_name", "user_id", "sent_dt").dropna()


def get_first_sends(lists: DataFrame) -> DataFrame:
    """Return the earliest send per list and user."""
    first_sent_dt = F.min("sent_dt").alias("sent_dt")
    return filter_valid_sends(lists).groupBy("list_name", "user_id").agg(first_sent_dt)


def compute_send_outcomes(
    lists: DataFrame,
    growth: DataFrame,
    group_id: int,
    within_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Return first sends with ``joined_dt``: the first entry in the conversion window, or null."""
    is_conversion = follows_within("action_dt", "sent_dt", within_days)
    return (
        get_first_sends(lists)
        .join(get_group_entries(growth, group_id).distinct(), "user_id", "left")
        .groupBy("list_name", "user_id", "sent_dt")
        .agg(F.min(F.when(is_conversion, F.col("action_dt"))).alias("joined_dt"))
    )


def compare_campaigns(outcomes: DataFrame) -> DataFrame:
    """Compute recipients, conversions, conversion rate and median time to convert per list."""
    delay = hours_between("sent_dt", "joined_dt").alias("delay")
    delays = materialize(outcomes.select("list_name", delay))
    totals = delays.groupBy("list_name").agg(
        F.count("*").alias("recipients"), F.count("delay").alias("converts")
    )
    medians = compute_exact_median(delays, "delay", ["list_name"], "median_delay_hours")
    rates = totals.withColumn("conversion", F.expr("converts / recipients"))
    return rates.join(medians, "list_name", "left")


def compute_campaign_retention(
    outcomes: DataFrame,
    growth: DataFrame,
    group_id: int,
    check_days: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Compute N-day retention of converted users per list, excluding checks past the log's end."""
    events = growth.filter(F.col("group_id") == group_id).drop("group_id").distinct()
    checks = (
        outcomes.filter("joined_dt IS NOT NULL")
        .join(events, "user_id")
        .withColumn("days_after", F.explode(F.lit(list(check_days))))
        .withColumn("check_dt", F.col("joined_dt") + days(F.col("days_after")))
        .groupBy("list_name", "user_id", "days_after", "check_dt")
        .agg(is_inside(F.col("check_dt")).alias("is_inside"))
        .withColumn("is_observed", F.col("check_dt") <= log_end(growth))
    )
    return (
        checks.groupBy("list_name", "days_after")
        .agg(
            F.expr("count_if(is_observed) AS observed"),
            F.expr("count_if(is_observed AND is_inside) AS retained"),
        )
        .withColumn("retention", F.try_divide("retained", "observed"))
    )


def attribute_last_touch(
    lists: DataFrame,
    growth: DataFrame,
    group_id: int,
    within_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Attribute each entry to the latest preceding send within the conversion window, if any."""
    entries = get_group_entries(growth, group_id).distinct()
    sends = (
        filter_valid_sends(lists).distinct().withColumnRenamed("user_id", "recipient")
    )
    join_cond = F.expr("user_id = recipient") & follows_within(
        "action_dt", "sent_dt", within_days
    )
    last_touch = F.expr(
        "min(struct(action_dt - sent_dt AS delay, list_name)).list_name AS list_name"
    )
    return (
        entries.join(sends, join_cond, "left")
        .groupBy("user_id", "action_dt")
        .agg(
            last_touch,
            F.max("sent_dt").alias("sent_dt"),
            F.count_distinct("list_name").alias("lists_touched"),
        )
    )


def compute_conversion_by_score_decile(
    lists: DataFrame, user_scores: DataFrame, growth: DataFrame, group_id: int
) -> DataFrame:
    """Compute the share of scored recipients who ever entered the group, per ``sum_k`` decile."""
    converted = (
        get_group_entries(growth, group_id)
        .selectExpr("user_id", "true AS converted")
        .distinct()
    )
    recipients = (
        user_scores.select("user_id", "sum_k")
        .filter("sum_k IS NOT NULL")
        .join(lists.select("user_id").distinct(), "user_id", "left_semi")
        .join(converted, "user_id", "left")
    )
    ranked = with_row_number(
        recipients, [F.desc("sum_k"), "user_id"], "place", size="n"
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("converts").over(running_window), F.sum("converts").over(full_window)
    )
    return (
        ranked.groupBy(F.expr("int(1 + 10 * (place - 1) div n) AS decile"))
        .agg(
            F.count("*").alias("recipients"),
            F.count("converted").alias("converts"),
            F.min("sum_k").alias("min_sum_k"),
            F.max("sum_k").alias("max_sum_k"),
        )
        .withColumns(
            {"conversion": F.expr("converts / recipients"), "cumulative_share": share}
        )
    )


def compute_campaign_lift(
    lists: DataFrame,
    user_scores: DataFrame,
    growth: DataFrame,
    group_id: int,
    within_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Compute each list's conversion lift over a control group of scored, uncontacted users."""
    periods = (
        lists.filter("list_name IS NOT NULL AND sent_dt IS NOT NULL")
        .groupBy("list_name")
        .agg(F.min("sent_dt").alias("start_dt"))
        .withColumn("end_dt", F.col("start_dt") + days(within_days))
    )
    first_entries = (
        get_group_entries(growth, group_id)
        .groupBy("user_id")
        .agg(F.min("action_dt").alias("time"))
    )
    users = (
        user_scores.select("user_id")
        .join(first_entries, "user_id", "left")
        .join(
            lists.selectExpr("user_id", "list_name", "1 AS listed").distinct(),
            "user_id",
            "left",
        )
    )
    cohorts = materialize(users.groupBy("listed", "list_name", "time").count())
    treated = (
        skew_join(cohorts, periods, "list_name")
        .filter("time IS NULL OR time > start_dt")
        .groupBy("list_name")
        .agg(
            F.sum("count").alias("treated"),
            F.expr("sum(if(time <= end_dt, count, 0)) AS joined"),
        )
    )
    control = _count_control_users(
        cohorts.filter("listed IS NULL").select("time", "count"), periods
    )
    return (
        control.join(treated, "list_name", "left")
        .fillna(0, ["treated", "joined"])
        .selectExpr(
            "list_name",
            "start_dt",
            "treated",
            "joined AS treated_joined",
            "control",
            "control_joined",
            "try_divide(try_divide(joined, treated), try_divide(control_joined, control)) AS lift",
        )
    )


def _count_control_users(first_entries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per list, count control users with no entry by its start, and how many entered by its end.

    All lists share the same control users. To avoid a cross join, each list's start and end times
    are unioned with the users' first entries, and the counts come from a single running total.
    """
    boundaries = periods.selectExpr(
        "list_name", "explode(array(start_dt, end_dt)) AS time", "0L AS count"
    )
    timeline = boundaries.unionByName(first_entries, allowMissingColumns=True)
    return (
        with_running_total(
            timeline, "count", [F.asc_nulls_last("time")], "entered", size="users"
        )
        .filter("list_name IS NOT NULL")
        .groupBy("list_name")
        .agg(
            F.min("time").alias("start_dt"),
            F.expr("max(users) - min(entered) AS control"),
            F.expr("max(entered) - min(entered) AS control_joined"),
        )
    )


def build_next_campaign_lists(
    user_scores: DataFrame, members: DataFrame, lists: DataFrame, tiles: int = 10
) -> DataFrame:
    """Rank scored, uncontacted users not in ``members`` and split them into ``tiles`` buckets."""
    excluded_users = members.select("user_id").union(lists.select("user_id")).distinct()
    order = [F.desc_nulls_last("best_k"), F.desc_nulls_last("sum_k"), "user_id"]
    prospects = user_scores.drop("best_cnt_users").join(
        excluded_users, "user_id", "left_anti"
    )
    return with_row_number(prospects, order, "place", size="n").selectExpr(
        "user_id",
        "place",
        f"int(1 + {tiles:d} * (place - 1) div n) AS tile",
        "best_group_id",
        "best_k",
    )
