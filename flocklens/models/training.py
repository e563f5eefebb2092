"""Training, persistence and evaluation of small regression models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.sources.scratch import materialize

_REG_PARAM = 1e-4


def train(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str,
    model_path: str,
) -> None:
    """Fit a 'binomial' or 'gaussian' regression on numeric columns and save it to a new directory.

    With few features, iteratively reweighted least squares needs only a few passes over the data.
    """
    numeric_df = train_df.select(
        *(F.col(name).cast("double") for name in (*feature_cols, label_col))
    )
    # One all-zero feature row per class keeps the fit defined if either or both classes are absent.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *("0D" for _ in feature_cols), "double(id)"
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=_REG_PARAM, tol=1e-3
    )
    model = regression.fit(assembler.transform(materialize(numeric_df.union(prior))))
    PipelineModel([assembler, model]).save(model_path)


def predict(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add predictions from the model saved at ``model_path`` as ``output_col``."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.drop("features").withColumnRenamed("prediction", output_col)


def evaluate_classifier(
    predictions: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Return ROC AUC and calibration metrics. AUC is None unless both classes are present."""
    eval_df = predictions.select(
        F.col(label_col).cast("double").alias("label"), F.col(score_col).alias("score")
    )
    n_rows, positive_share, mean_score = eval_df.select(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    auc = None
    if n_rows and 0 < positive_share < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(eval_df)
    return {
        "rows": n_rows,
        "positive_share": positive_share,
        "mean_score": mean_score,
        "auc": auc,
    }
