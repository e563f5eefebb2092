"""Like count prediction: a per-wall intercept plus hour, author and repost effects.

All errors and effects are on the ln(1 + likes) scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.models.training import predict, train
from flocklens.operators.skew import skew_join
from flocklens.operators.walls import dedupe_posts

_FEATURES = {
    **{f"hour_{hour}": f"hour(posted_dt_precise) = {hour}" for hour in range(24)},
    "by_owner": "author_id <=> wall_id",
    "no_author": "author_id IS NULL",
    "is_copy": "repost_from_source_id_signed <> 0",
}
# Pseudocount, in posts, for shrinking each wall's intercept towards the global intercept.
_SHRINKAGE = 0.5
_LEVELS_SCHEMA = "wall_id bigint, posts bigint, level double, mean double"


def build_post_features(posts: DataFrame) -> DataFrame:
    """Build pre-publication features and the ``log_likes`` label for each post with known likes."""
    columns = [
        "posted_dt_precise",
        "likes",
        "author_id",
        "repost_from_source_id_signed",
    ]
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in _FEATURES.items())
    valid_posts = dedupe_posts(posts.filter("likes >= 0"), *columns)
    return valid_posts.selectExpr("*", "log1p(likes) AS log_likes", *feature_exprs)


def train_likes(posts: DataFrame, model_dir: str) -> None:
    """Fit feature effects on ``log_likes`` centred by wall; save them and the wall intercepts."""
    means = posts.groupBy("wall_id").agg(F.avg("log_likes").alias("mean"))
    centred = skew_join(posts, means, "wall_id").withColumn(
        "excess", F.expr("log_likes - mean")
    )
    train(centred, list(_FEATURES), "excess", "gaussian", f"{model_dir}/effects")
    intercepts = (
        predict(posts, f"{model_dir}/effects", "effect")
        .rollup("wall_id")
        .agg(
            F.count("*").alias("posts"),
            F.expr("avg(log_likes - effect) AS level"),
            F.avg("log_likes").alias("mean"),
        )
    )
    intercepts.write.parquet(f"{model_dir}/levels")


def predict_likes(posts: DataFrame, model_dir: str) -> DataFrame:
    """Return ``predicted_likes`` from the saved model and ``baseline_likes`` from the wall mean."""
    intercepts = posts.sparkSession.read.schema(_LEVELS_SCHEMA).parquet(
        f"{model_dir}/levels"
    )
    global_stats = intercepts.filter("wall_id IS NULL").select("level", "mean").first()
    global_intercept, global_mean = map(F.lit, global_stats or (0.0, 0.0))
    weight = F.col("posts") / (F.col("posts") + _SHRINKAGE)
    intercept = F.coalesce(
        weight * F.col("level") + (1 - weight) * global_intercept, global_intercept
    )
    effects = predict(posts, f"{model_dir}/effects", "effect").drop(*_FEATURES)
    return skew_join(effects, intercepts, "wall_id", "left").select(
        "wall_id",
        "post_id",
        "likes",
        F.greatest(F.expm1(intercept + F.col("effect")), F.lit(0.0)).alias(
            "predicted_likes"
        ),
        F.expm1(F.coalesce("mean", global_mean)).alias("baseline_likes"),
    )


def evaluate_likes(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count and the log-scale RMSE of the model and the baseline."""
    metrics = predictions.selectExpr(
        "count(*) AS rows",
        "sqrt(avg(pow(log1p(predicted_likes) - log1p(likes), 2))) AS rmse",
        "sqrt(avg(pow(log1p(baseline_likes) - log1p(likes), 2))) AS baseline_rmse",
    )
    return metrics.first().asDict()
