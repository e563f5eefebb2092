"""Conversion prediction: which campaign recipients will join the group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.times import DateLike, follows_within, moment
from flocklens.models.training import predict, train
from flocklens.operators.campaigns import CONVERSION_WINDOW_DAYS, get_first_sends
from flocklens.operators.growth import is_inside
from flocklens.sources.scratch import materialize

_FEATURES = {
    "is_member": "double(is_inside)",
    "is_former_member": "double(is_logged AND NOT is_inside)",
    "earlier_lists": "log1p(earlier_sends)",
    "has_best_k": "double((best_k > 0) IS TRUE)",
    "log_best_k": "coalesce(ln(best_k), 0)",
    "has_sum_k": "double((sum_k > 0) IS TRUE)",
    "log_sum_k": "coalesce(ln(sum_k), 0)",
}


def build_send_features(
    lists: DataFrame, growth: DataFrame, user_scores: DataFrame, group_id: int
) -> DataFrame:
    """Build user features as of each first send, with the ``joined`` conversion label."""
    group_events = (
        growth.filter(F.col("group_id") == group_id).drop("group_id").distinct()
    )
    in_window = follows_within("action_dt", "sent_dt", CONVERSION_WINDOW_DAYS)
    earlier_sends = F.rank().over(Window.partitionBy("user_id").orderBy("sent_dt")) - 1
    finite_scores = user_scores.selectExpr(
        "user_id",
        *(f"if({k} < double('inf'), {k}, NULL) AS {k}" for k in ("best_k", "sum_k")),
    )
    return (
        get_first_sends(lists)
        .join(group_events, "user_id", "left")
        .groupBy("list_name", "user_id", "sent_dt")
        .agg(
            (F.count_if((F.col("action_type") == "enter") & in_window) > 0).alias(
                "joined"
            ),
            is_inside(F.col("sent_dt")).alias("is_inside"),
            F.expr("count_if(action_dt <= sent_dt) > 0 AS is_logged"),
        )
        .withColumn("earlier_sends", earlier_sends)
        .join(finite_scores, "user_id", "left")
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
        .select("list_name", "user_id", "sent_dt", "joined", *_FEATURES)
    )


def predict_conversion(
    send_features: DataFrame, cutoff: DateLike, model_dir: str
) -> DataFrame:
    """Train on sends before ``cutoff`` and predict the conversion ``probability`` of the rest."""
    send_features = materialize(send_features)
    is_train = F.col("sent_dt") < moment(cutoff)
    train(
        send_features.filter(is_train), list(_FEATURES), "joined", "binomial", model_dir
    )
    scored = predict(send_features.filter(~is_train), model_dir, "probability")
    return scored.select("list_name", "user_id", "joined", "probability")
