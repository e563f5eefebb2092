"""Lookalike scoring based on how closely a user's subscriptions match a group's members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.audience import with_membership
from flocklens.operators.skew import skew_join
from flocklens.sources.scratch import materialize

# Pseudo-count of subscribers that smooths a group's member share towards the overall share.
_SMOOTHING = 10


def _out_of_fold_counts(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """For each fold, count the ``members`` and ``others`` rows in all the remaining folds."""
    window = Window.partitionBy(*partition_cols)
    counts = df.groupBy(*partition_cols, "fold").agg(
        F.expr("count_if(is_member) AS members"),
        F.expr("count_if(NOT is_member) AS others"),
    )
    return counts.withColumns(
        {name: F.sum(name).over(window) - F.col(name) for name in ("members", "others")}
    )


def score_lookalikes(
    links: DataFrame, members: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Compute a 0 to 1 ``score`` of how likely each user in ``links`` is to be in ``members``.

    ``members`` must be deduplicated. The model is naive Bayes with one weight per group, stored in
    a DataFrame so that it scales to any number of groups. Users are split into folds and scored
    using only the other folds, so every score is out-of-fold. A user's groups are highly
    correlated, so the summed log-likelihood ratio is divided by the square root of the group count.
    """
    fold = F.pmod(F.xxhash64("user_id"), F.lit(num_folds))
    links = materialize(
        with_membership(links.distinct(), members).withColumn("fold", fold)
    )
    users = links.select("user_id", "fold", "is_member").distinct()
    prior_odds = _out_of_fold_counts(users, []).selectExpr(
        "fold", "(members + 1) / (others + 1) AS odds"
    )
    member_link_share = _out_of_fold_counts(links, []).selectExpr(
        "fold", "(members + 1) / (members + others + 2) AS share"
    )
    log_likelihood_ratio = (
        f"ln((members / share + {_SMOOTHING}) / (others / (1 - share) + {_SMOOTHING}))"
    )
    # Both broadcast tables are small, with one row per fold.
    weights = (
        _out_of_fold_counts(links, ["group_id"])
        .join(F.broadcast(member_link_share), "fold")
        .selectExpr("group_id", "fold", f"{log_likelihood_ratio} AS evidence")
    )
    return (
        skew_join(links, weights, ["group_id", "fold"])
        .groupBy("user_id", "is_member", "fold")
        .agg(F.count("*").alias("group_count"), F.sum("evidence").alias("evidence"))
        .join(F.broadcast(prior_odds), "fold")
        .selectExpr(
            "user_id",
            "group_count",
            "is_member",
            "1 / (1 + exp(-evidence / sqrt(group_count)) / odds) AS score",
        )
    )
