"""Machine learning jobs that train on the stored tables.

Jobs that can be evaluated on held-out data log their metrics and write them to ``quality.json``
under ``out_dir``. A fitted model is saved there as ``model``, and scoring uses the saved copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens import HOME_GROUP_ID
from flocklens.functions.times import DateLike, moment
from flocklens.models import (
    churn,
    conversion,
    likes,
    lookalike,
    recommend,
    segments,
    suspicious,
)
from flocklens.models.training import evaluate_classifier
from flocklens.operators.audience import (
    group_subscriptions,
    seed_interests,
    seed_members,
)
from flocklens.sources.outputs import report_metrics, save
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.tables import open_tables
from flocklens.sources.text import write_id_list

CUTOFF = "2024-03-01"


def predict_campaign_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = CUTOFF,
    home_group: int = HOME_GROUP_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on sends before ``cutoff`` to predict home group joins, and score later sends."""
    out_dir = out_dir or new_scratch_path(spark, "conversion")
    tables = open_tables(spark, data_dir)
    inputs = tables["campaign_lists"], tables["group_growth"], tables["user_scores"]
    sends = conversion.build_send_features(*inputs, home_group)
    scored = conversion.predict_conversion(sends, cutoff, f"{out_dir}/model")
    scored = save(scored, f"{out_dir}/predictions")
    report_metrics(spark, evaluate_classifier(scored, "joined", "probability"), out_dir)
    return scored


def predict_member_exit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict which members as of ``cutoff`` will leave their group within four weeks."""
    out_dir = out_dir or new_scratch_path(spark, "churn")
    tables = open_tables(spark, data_dir)
    inputs = tables["group_growth"], tables["reactions"]
    scored = churn.predict_exits(*inputs, cutoff, f"{out_dir}/model")
    scored = save(scored, f"{out_dir}/predictions")
    report_metrics(spark, evaluate_classifier(scored, "exited", "probability"), out_dir)
    return scored


def predict_post_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: DateLike = CUTOFF,
    final_before: DateLike = "2024-03-22",
    out_dir: str | None = None,
) -> DataFrame:
    """Train on posts before ``cutoff`` and predict like counts for later posts.

    Posts on or after ``final_before`` are excluded because their counters are still growing.
    """
    out_dir = out_dir or new_scratch_path(spark, "likes")
    posts = materialize(
        likes.build_post_features(open_tables(spark, data_dir)["posts"])
    )
    posted_at = F.col("posted_dt_precise")
    likes.train_likes(posts.filter(posted_at < moment(cutoff)), f"{out_dir}/model")
    test_posts = posts.filter(
        (posted_at >= moment(cutoff)) & (posted_at < moment(final_before))
    )
    predictions = save(
        likes.predict_likes(test_posts, f"{out_dir}/model"), f"{out_dir}/predictions"
    )
    report_metrics(spark, likes.evaluate_likes(predictions), out_dir)
    return predictions.drop("baseline_likes")


def score_lookalike_users(
    spark: SparkSession,
    data_dir: str,
    *,
    home_group: int = HOME_GROUP_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each user's similarity to home group members based on their other subscriptions.

    Scores for non-members are written as ``prospects``.
    """
    out_dir = out_dir or new_scratch_path(spark, "lookalikes")
    tables = open_tables(spark, data_dir)
    subscriptions = group_subscriptions(
        tables["subscriptions"], except_group=home_group
    )
    members = seed_members(tables["group_members"], home_group)
    scored = materialize(lookalike.score_lookalikes(subscriptions, members))
    save(scored.filter("NOT is_member").drop("is_member"), f"{out_dir}/prospects")
    report_metrics(spark, evaluate_classifier(scored, "is_member", "score"), out_dir)
    return scored


def recommend_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    home_group: int = HOME_GROUP_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend new groups to each user based on subscription co-occurrence.

    One group per user is held out from training. The model is evaluated by its hit rate on the
    held-out groups, compared with a popularity baseline.
    """
    out_dir = out_dir or new_scratch_path(spark, "recommendations")
    subscriptions = open_tables(spark, data_dir)["subscriptions"]
    user_groups = materialize(
        recommend.hold_out(group_subscriptions(subscriptions, home_group))
    )
    train = user_groups.filter("NOT is_hidden").drop("is_hidden")
    holdout = user_groups.filter("is_hidden")
    rules = recommend.learn_rules(train)
    recommendations = (
        recommend.recommend(train, rules, n)
        .join(holdout.selectExpr("user_id", "group_id AS hidden_id"), "user_id", "left")
        .withColumn("is_hidden", F.expr("(group_id = hidden_id) IS TRUE"))
        .select("user_id", "place", "group_id", "score", "is_hidden")
    )
    recommendations = save(recommendations, f"{out_dir}/recommendations")
    baseline = recommend.recommend(train, rules.filter("size(given) = 0"), n)
    metrics = {
        "hit_rate": recommend.hit_rate(recommendations.filter("is_hidden"), holdout),
        "baseline_hit_rate": recommend.hit_rate(baseline, holdout),
    }
    report_metrics(spark, metrics, out_dir)
    return recommendations


def segment_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    segment_count: int = 8,
    home_group: int = HOME_GROUP_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster the home group's members into interest segments by the other groups they follow.

    Each segment's size and ten most followed groups are written as ``segment_profiles``.
    """
    out_dir = out_dir or new_scratch_path(spark, "segments")
    tables = open_tables(spark, data_dir)
    interests = seed_interests(
        tables["group_members"], tables["subscriptions"], home_group
    )
    segmented = segments.segment_users(interests, segment_count)
    save(
        segments.describe_segments(segmented, interests), f"{out_dir}/segment_profiles"
    )
    return segmented


def flag_suspicious_accounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score each account's join, follow and like activity for automation, and flag likely bots.

    The flagged accounts are written as the id list ``suspicious_ids``. Pass it as
    ``excluded_ids`` to exclude them from affinities, user scores and campaign lists.
    """
    out_dir = out_dir or new_scratch_path(spark, "accounts")
    tables = open_tables(spark, data_dir)
    inputs = tables["subscriptions"], tables["group_growth"], tables["reactions"]
    accounts = suspicious.flag_accounts(suspicious.account_activity(*inputs))
    write_id_list(accounts.filter("is_suspicious"), f"{out_dir}/suspicious_ids")
    return accounts
