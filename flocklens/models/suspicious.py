"""Unsupervised detection of likely bot accounts.

No labels are available, so accounts are flagged as outliers against the population. The signals
measure breadth rather than volume: an engaged user likes hundreds of posts on a few walls, while a
bot interacts with hundreds of groups and walls.
"""

from math import log1p

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.functions.ids import reaction_wall_id
from flocklens.operators.growth import first_scans
from flocklens.operators.parts import repartition_by_row_count
from flocklens.operators.skew import skew_join
from flocklens.sources.scratch import materialize

SIGNALS = (
    "groups_followed",
    "users_followed",
    "groups_joined",
    "groups_left",
    "walls_reacted_on",
)

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Without a floor, the spread is 0 when most accounts share the same small count, which would make
# any other value an extreme outlier.
_MIN_SPREAD = 0.5
_TOUCHES_PER_TASK = 1_000_000


def account_activity(
    subscriptions: DataFrame, growth: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Count each user's distinct interaction targets for each of ``SIGNALS``.

    Rows are shuffled into partitions of bounded size before deduplication, so task memory does not
    grow with the input and a highly active user's rows are distributed across all tasks.
    """
    signal_ids = {signal: F.lit(index) for index, signal in enumerate(SIGNALS)}
    follow_signal = F.when(F.col("is_group") == 1, signal_ids["groups_followed"])
    follows = subscriptions.select(
        "user_id",
        follow_signal.otherwise(signal_ids["users_followed"]),
        "subscribed_on",
    )
    membership_events = skew_join(growth, materialize(first_scans(growth)), "group_id")
    membership_signal = F.when(
        F.col("action_type") == "enter", signal_ids["groups_joined"]
    )
    membership_changes = membership_events.filter("action_dt > first_scan_dt").select(
        "user_id", membership_signal.otherwise(signal_ids["groups_left"]), "group_id"
    )
    user_reactions = reactions.filter("is_actor_a_user = 1").select(
        "actor_id", signal_ids["walls_reacted_on"], reaction_wall_id()
    )
    interactions = (
        follows.union(membership_changes)
        .union(user_reactions)
        .toDF("user_id", "signal", "thing")
    )
    n_rows = sum(table.count() for table in (subscriptions, growth, reactions))
    deduplicated = repartition_by_row_count(
        interactions, n_rows, _TOUCHES_PER_TASK, *interactions.columns
    ).distinct()
    counts = (
        F.count_if(F.col("signal") == signal_ids[signal]).alias(signal)
        for signal in SIGNALS
    )
    return deduplicated.groupBy("user_id").agg(*counts)


def flag_accounts(
    activity: DataFrame, extreme_z: float = 6.5, unusual_z: float = 5.0
) -> DataFrame:
    """Add each account's ``suspicion`` score, ``is_suspicious`` flag and ``reasons``.

    An account is suspicious if one signal reaches ``extreme_z`` or two reach ``unusual_z``. The
    thresholds and the score are robust z-scores on a log scale. Center and spread are estimated
    from the quartiles of each signal's non-zero values, which bots barely affect.
    """
    activity = materialize(activity)
    quartiles = activity.select(
        *(
            F.percentile_approx(F.nullif(name, F.lit(0)), [0.25, 0.5, 0.75])
            for name in SIGNALS
        )
    ).first()
    z_scores = {}
    for name, signal_quartiles in zip(SIGNALS, quartiles, strict=True):
        q1, median, q3 = map(log1p, signal_quartiles or (0, 0, 0))
        z_scores[name] = (F.log1p(name) - median) / max(
            (q3 - q1) / _NORMAL_IQR, _MIN_SPREAD
        )
    flagged_signals = (
        F.when(z_score >= unusual_z, name) for name, z_score in z_scores.items()
    )
    reasons = F.array_compact(F.array(*flagged_signals))
    return (
        activity.withColumn("suspicion", F.greatest(*z_scores.values()))
        .withColumn(
            "is_suspicious", (F.col("suspicion") >= extreme_z) | (F.size(reasons) >= 2)
        )
        .withColumn(
            "reasons", F.when(F.col("is_suspicious"), F.array_join(reasons, ", "))
        )
    )
