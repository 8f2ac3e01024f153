"""Predict a product's category from its weight, dimensions and photo count."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    isnotnull,
    isnull,
    lit,
    nanvl,
    when,
)

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.models import training
from cartlake.operators.running import running_sum, with_window_measures
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import publish_gold_table
from cartlake.session import run_concurrently
from cartlake.workspace import pin

_CATEGORY_COLUMN = "product_category_name"

# Measurements are roughly log-normal within a category. A weight or dimension of 0 is treated as missing.
_FEATURES = {
    "photos": "ln(1 + double(product_photos_qty))",
    "weight": "ln(product_weight_g)",
    "length": "ln(product_length_cm)",
    "height": "ln(product_height_cm)",
    "width": "ln(product_width_cm)",
}


def product_category_imputation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, folds: int = 4
) -> DataFrame:
    """Predict a category for every product, and publish `gold.category_suggestions` for those without one.

    The categorized products are dealt out evenly to folds, and each fold is scored by a Gaussian naive Bayes
    model that learned from the others. A product's own category has no bearing on its prediction, so one
    that differs from it is worth a second look.
    """
    lake = Lake.at(spark, lake_root)
    products = Marketplace(spark, data_dir).table("shop_products").distinct()
    folds_df = with_window_measures(
        products,
        [],
        ["product_id"],
        example=running_sum(isnotnull(_CATEGORY_COLUMN).cast("int")),
    )
    # Unlabeled products form an extra fold, scored by a model trained on all labeled products.
    folds_df = pin(
        folds_df.withColumn(
            "fold",
            when(isnull(_CATEGORY_COLUMN), folds).otherwise(col("example") % folds),
        )
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        return _predict(
            folds_df.where(~in_fold).dropna(subset=_CATEGORY_COLUMN),
            folds_df.where(in_fold),
        )

    predictions = pin(
        union_by_name(run_concurrently(spark, score_fold, range(folds + 1)))
    )
    publish_gold_table(
        predictions.where(isnull(_CATEGORY_COLUMN)).drop(_CATEGORY_COLUMN),
        lake,
        "category_suggestions",
    )
    accuracy = predictions.agg(
        avg((col("predicted_category") == col(_CATEGORY_COLUMN)).cast("int"))
    ).first()[0]
    training.report_metrics(
        spark, lake.models("product_categories"), held_out_accuracy=accuracy
    )
    return predictions


def _predict(train_df: DataFrame, products: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        null_columns = {
            "predicted_category": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return products.select("product_id", _CATEGORY_COLUMN).withColumns(null_columns)

    label_indexer = StringIndexer(inputCol=_CATEGORY_COLUMN, outputCol="label").fit(
        train_df
    )
    stages = [
        training.build_mean_imputer(train_df, _FEATURES),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(label_indexer.transform(train_df))
        .transform(products)
    )
    # Training rows with identical features have zero variance, which produces NaN probabilities.
    confidence = nanvl(array_max(vector_to_array(col("probability"))), lit(0.0))
    return predictions.select(
        "product_id",
        _CATEGORY_COLUMN,
        "predicted_category",
        confidence.alias("confidence"),
    )
