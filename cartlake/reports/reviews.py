"""Reports on review scores and review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from cartlake.functions.text import words
from cartlake.marketplace import REVIEW_TEXT_COLUMNS, Marketplace


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of delivered orders' latest review scores by days past the estimated delivery date."""
    market = Marketplace(spark, data_dir)
    reviewed_orders = market.delivered_orders("delay_days").join(
        market.latest_review_scores(), "order_id"
    )
    return reviewed_orders.groupBy("delay_days").agg(
        count("*").alias("order_count"),
        *(
            count_if(col("review_score") == score).alias(f"score_{score}_count")
            for score in range(1, 6)
        ),
        avg("review_score").alias("mean_score"),
    )


def review_terms_by_score(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Count the low-scoring (1, 2) and high-scoring (4, 5) reviews whose title or comment contains each term."""
    terms = explode(array_distinct(words(*REVIEW_TEXT_COLUMNS))).alias("term")
    return (
        Marketplace(spark, data_dir)
        .reviews()
        .select("review_score", terms)
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            count_if(col("review_score") <= 2).alias("low_count"),
            count_if(col("review_score") >= 4).alias("high_count"),
            avg("review_score").alias("mean_score"),
        )
        .where(col("review_count") >= min_reviews)
    )
