"""Recommend products based on each buyer's category affinity and on product popularity.

A product's score is proportional to the estimated probability that it is the buyer's next purchase:

    buyer's purchases in its category x its share of that category  +  prior x its share of all purchases

To avoid a cross join of buyers and products, products are ranked by popularity within segments (`shelf`): one per
category and one global. If a buyer has purchased n products in a segment, its top k unpurchased products are among
the first n + k, so scoring only these candidates gives exactly the same result as scoring every product.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from cartlake.lake import Lake
from cartlake.marketplace import Marketplace
from cartlake.models import training
from cartlake.operators.joins import lookup_join
from cartlake.operators.ranking import top_rows
from cartlake.operators.running import group_sum, running_count, with_window_measures
from cartlake.operators.stacking import union_by_name
from cartlake.plans.gold import publish_gold_table
from cartlake.session import get_shuffle_partitions, run_concurrently
from cartlake.workspace import pin_as_table

_PRIOR_PURCHASES = 2
_RANKS_PER_PAGE = 1_000
_GLOBAL_SEGMENT = "all"
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


class Recommender:
    """Recommends the top `length` products for each buyer based on purchase history."""

    def __init__(self, purchases: DataFrame, length: int) -> None:
        """`purchases` must have one row per `customer_id` and `product_id`, with its `product_category_name`."""
        self._owned = pin_as_table(purchases)
        self._length = length
        category_segment = coalesce(
            concat(lit("="), "product_category_name"), lit("unknown")
        )
        self._shelved = self._owned.select(
            *_CUSTOMER_PRODUCT_KEYS,
            explode(array(category_segment, lit(_GLOBAL_SEGMENT))).alias("shelf"),
        )
        popularity = self._shelved.groupBy("shelf", "product_id").agg(
            count("*").alias("buyers")
        )
        ranked_products = with_window_measures(
            popularity.withColumn("most_first", -col("buyers")),
            ["shelf"],
            ["most_first", "product_id"],
            place=running_count(),
            shelf_purchases=group_sum("buyers"),
        )
        self._shelves = pin_as_table(ranked_products.drop("most_first"))

    def lists(self) -> DataFrame:
        """Return each buyer's top unpurchased products with their `list_position` and `score`."""
        category_affinity = when(
            col("shelf") != _GLOBAL_SEGMENT, col("owned") / col("shelf_purchases")
        ).otherwise(0.0)
        score = col("buyers") * (
            category_affinity + _PRIOR_PURCHASES / max(self._owned.count(), 1)
        )
        # Union in purchased products with a null score to exclude them without an anti-join over all candidates.
        candidates = union_by_name(
            [
                self._candidates().select(
                    *_CUSTOMER_PRODUCT_KEYS, score.alias("score")
                ),
                self._owned.select(*_CUSTOMER_PRODUCT_KEYS),
            ]
        )
        unpurchased_score = when(every(isnotnull("score")), F.max("score"))
        scored = (
            candidates.groupBy(*_CUSTOMER_PRODUCT_KEYS)
            .agg(unpurchased_score.alias("score"))
            .dropna()
        )
        top_products = top_rows(
            scored,
            ["customer_id"],
            [desc("score"), "product_id"],
            self._length,
            "list_position",
        )
        return top_products.select(
            "customer_id", "list_position", "product_id", "score"
        )

    def buyers_of_best_sellers(self, purchases: DataFrame) -> DataFrame:
        """Return buyers whose distinct `purchases` include a hit for the baseline of unpurchased best sellers.

        Baseline lists are not materialized: a product's position is its rank minus the past purchases ranked above it.
        """
        global_ranks = self._shelves.where(col("shelf") == _GLOBAL_SEGMENT).select(
            "product_id", "place"
        )
        new_purchases = lookup_join(
            purchases.join(self._owned, _CUSTOMER_PRODUCT_KEYS, "left_anti"),
            global_ranks,
            "product_id",
            "inner",
        )
        best_ranks = new_purchases.groupBy("customer_id").agg(
            F.min("place").alias("best")
        )
        return (
            lookup_join(
                lookup_join(self._owned, best_ranks, "customer_id", "inner"),
                global_ranks,
                "product_id",
                "inner",
            )
            .groupBy("customer_id", "best")
            .agg(count_if(col("place") < col("best")).alias("owned_before"))
            .where(col("best") - col("owned_before") <= self._length)
            .select("customer_id")
        )

    def _candidates(self) -> DataFrame:
        """Return the top n + `length` products for each buyer and segment in which they have n > 0 purchases."""
        purchase_counts = pin_as_table(
            self._shelved.groupBy("customer_id", "shelf").agg(count("*").alias("owned"))
        )
        max_rank = col("owned") + self._length
        # Pruned to the ranks that any buyer needs, the rankings are usually small enough for Spark to broadcast.
        rank_limits = purchase_counts.groupBy("shelf").agg(
            F.max(max_rank).alias("reach")
        )
        top_products = pin_as_table(
            lookup_join(self._shelves, rank_limits, "shelf").where(
                col("place") <= col("reach")
            )
        )

        # Paginate ranks across tasks to avoid skew when a buyer has purchased much of the catalog.
        pages = purchase_counts.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE)))
        )
        partitioned_pages = pages.repartition(
            get_shuffle_partitions(pages.sparkSession), "customer_id", "first"
        )
        page_ranks = sequence(
            "first", least(max_rank, col("first") + _RANKS_PER_PAGE - 1)
        )
        return lookup_join(
            partitioned_pages.withColumn("place", explode(page_ranks)),
            top_products,
            ["shelf", "place"],
            "inner",
        )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: str = training.TRAINING_CUTOFF,
    length: int = 10,
) -> DataFrame:
    """Publish `gold.recommendations` with unpurchased products for each buyer, based on purchases before `cutoff`.

    Reports the number of buyers who later purchased a recommended product, for the model and a best-seller baseline.
    """
    market = Marketplace(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    sold_items = market.sold_items(*_CUSTOMER_PRODUCT_KEYS, "purchase_date").dropna()
    purchases = pin_as_table(
        sold_items.select(
            *_CUSTOMER_PRODUCT_KEYS,
            training.is_before("purchase_date", cutoff).alias("is_past"),
        ).distinct()
    )
    train_df, test_df = (
        purchases.where(col("is_past") == is_past).select(*_CUSTOMER_PRODUCT_KEYS)
        for is_past in (True, False)
    )

    recommender = Recommender(
        market.with_product(train_df, "product_category_name"), length
    )
    recommendations = publish_gold_table(recommender.lists(), lake, "recommendations")
    buyers_with_hits = (
        test_df.join(recommendations, _CUSTOMER_PRODUCT_KEYS, "left_semi")
        .select("customer_id")
        .distinct()
    )
    model_hits, baseline_hits = run_concurrently(
        spark,
        lambda buyers: buyers.count(),
        [buyers_with_hits, recommender.buyers_of_best_sellers(test_df)],
    )
    training.report_metrics(
        spark,
        lake.models("recommendations"),
        model_hits=model_hits,
        baseline_hits=baseline_hits,
    )
    return recommendations
