"""Shared helpers for model training, persistence and evaluation."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.sources.storage import Storage, join_path

log = logging.getLogger(__name__)

# Default train/test split date: models are trained on earlier data and evaluated on the rest.
TRAINING_CUTOFF = "2024-07-01"


def is_before(time_column: str, cutoff: str) -> Column:
    """Check whether a date or wall-clock timestamp falls before a `yyyy-MM-dd` cutoff date."""
    return col(time_column).cast("date") < lit(cutoff).cast("date")


def build_mean_imputer(
    train_df: DataFrame, features: Mapping[str, str]
) -> SQLTransformer:
    """Build a pipeline stage that computes named SQL expressions and imputes their nulls with the training mean.

    Unlike Spark's `Imputer`, it accepts a feature that is null in every training row.
    """
    means = train_df.selectExpr(
        *(f"zeroifnull(avg({sql}))" for sql in features.values())
    ).first()
    imputed_exprs = (
        f"coalesce({sql}, double('{mean!r}')) AS {name}"
        for (name, sql), mean in zip(features.items(), means)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"
    )


def fit_and_save(pipeline: Estimator, train_df: DataFrame, model_dir: str) -> None:
    """Fit a pipeline, including its feature stages, and save it, overwriting any existing model."""
    pipeline.fit(train_df).write().overwrite().save(join_path(model_dir, "pipeline"))


def load_model(model_dir: str) -> PipelineModel:
    """Load a model saved by `fit_and_save`."""
    return PipelineModel.load(join_path(model_dir, "pipeline"))


def positive_probability() -> Column:
    """Return a binary classifier's predicted probability for the positive class (label 1)."""
    return vector_to_array(col("probability"))[1]


def area_under_roc(
    predictions: DataFrame, label_column: str, probability_column: str
) -> float | None:
    """Compute ROC AUC for a boolean label, or return None if either class is absent."""
    eval_df = (
        predictions.select(col(label_column).cast("double"), probability_column)
        .toDF("label", "rawPrediction")
        .dropna()
    )
    if eval_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator().evaluate(eval_df)


def report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log a model's quality and keep it as `quality.json` in the model's folder."""
    log.info("quality of %s: %s", model_dir, metrics)
    Storage(spark).write_text(join_path(model_dir, "quality.json"), json.dumps(metrics))
