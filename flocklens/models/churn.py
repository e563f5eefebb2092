"""Churn prediction for group members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions.times import (
    DateLike,
    days,
    follows_within,
    hours_between,
    moment,
)
from flocklens.models.training import predict, train
from flocklens.operators.growth import first_scans, is_inside
from flocklens.operators.skew import skew_join
from flocklens.schemas import MEMBERSHIP_KEY

# Churn is highest among new members and decays within weeks. Members present in the group's first
# scan are not treated as new, however recent that scan was.
_FEATURES = {
    "is_joiner": "double(entered_dt > first_scan_dt)",
    "first_weeks": "if(entered_dt > first_scan_dt, exp(-tenure_days / 14), 0)",
    "first_months": "if(entered_dt > first_scan_dt, exp(-tenure_days / 56), 0)",
    "came_back": "double(earlier_exits > 0)",
    "log_reactions": "log1p(coalesce(reactions, 0))",
}


def build_member_features(
    growth: DataFrame, reactions: DataFrame, as_of: Column, horizon_days: int
) -> DataFrame:
    """Build point-in-time features for members at ``as_of``.

    The ``exited`` label is true if the member left within the next ``horizon_days``.
    """
    is_known = F.col("action_dt") <= as_of
    is_exit = F.col("action_type") == "exit"
    exits_in_horizon = is_exit & follows_within("action_dt", as_of, horizon_days)
    members = (
        growth.groupBy(*MEMBERSHIP_KEY)
        .agg(
            is_inside(as_of).alias("is_inside"),
            F.max(F.when(is_known, F.col("action_dt"))).alias("entered_dt"),
            F.count_if(is_known & is_exit).alias("earlier_exits"),
            F.bool_or(exits_in_horizon).alias("exited"),
        )
        .filter("is_inside")
    )
    activity = (
        reactions.filter("is_actor_a_user = 1 AND is_target_a_user = 0")
        .filter(F.col("first_seen_dt").between(as_of - days(horizon_days), as_of))
        .groupBy(
            F.col("target_id").alias("group_id"), F.col("actor_id").alias("user_id")
        )
        .agg(F.count("*").alias("reactions"))
    )
    members_with_activity = members.join(activity, MEMBERSHIP_KEY, "left")
    return (
        skew_join(members_with_activity, first_scans(growth), "group_id")
        .withColumn("tenure_days", hours_between("entered_dt", as_of) / 24)
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
        .select(*MEMBERSHIP_KEY, "exited", *_FEATURES)
    )


def predict_exits(
    growth: DataFrame,
    reactions: DataFrame,
    cutoff: DateLike,
    model_dir: str,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict the ``probability`` that each member at ``cutoff`` churns within the horizon.

    The model is trained on a snapshot from one horizon earlier, so labels are known by the cutoff.
    """
    as_of = moment(cutoff)
    train_df = build_member_features(
        growth, reactions, as_of - days(horizon_days), horizon_days
    )
    train(train_df, list(_FEATURES), "exited", "binomial", model_dir)
    test_df = build_member_features(growth, reactions, as_of, horizon_days)
    return predict(test_df, model_dir, "probability").select(
        *MEMBERSHIP_KEY, "exited", "probability"
    )
