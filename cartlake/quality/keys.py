"""Uniqueness, referential integrity and skew audits for the silver join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from cartlake.functions.digests import hash_columns
from cartlake.marketplace import Marketplace
from cartlake.operators.stacking import union_by_name

_ASSUMED_KEYS = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "shop_products": ["product_id"],
    "shop_sellers": ["seller_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "category_translations": ["product_category_name"],
}

# Maps each referenced (table, column) to the foreign keys that reference it.
_FOREIGN_KEYS = {
    ("shop_customers", "customer_id"): [("shop_orders", "customer_id")],
    ("shop_orders", "order_id"): [
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "order_id"),
    ],
    ("shop_products", "product_id"): [("order_items", "product_id")],
    ("shop_sellers", "seller_id"): [("order_items", "seller_id")],
    ("geolocation", "geolocation_zip_code_prefix"): [
        ("shop_customers", "customer_zip_code_prefix"),
        ("shop_sellers", "seller_zip_code_prefix"),
    ],
}

_JOIN_KEYS = [
    ("shop_orders", "customer_id"),
    ("order_payments", "order_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
]


def audit_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for `key_cols`, distinguishing exact duplicates from conflicting rows."""
    row_hash = hash_columns(*df.columns)
    per_key = df.groupBy(*key_cols).agg(
        count("*").alias("rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
    )
    is_non_null_key = forall(
        array(*map(isnotnull, key_cols)), lambda is_present: is_present
    )
    return per_key.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum(when(~is_non_null_key, col("rows")))).alias("null_key_rows"),
        count_if(is_non_null_key).alias("distinct_keys"),
        count_if(is_non_null_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(is_non_null_key & col("conflicts")).alias("conflicting_keys"),
        zeroifnull(F.max(when(is_non_null_key, col("rows")))).alias("max_rows_per_key"),
    )


def bronze_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the key of each bronze table that the silver joins assume to be unique."""
    market = Marketplace(spark, data_dir)
    return union_by_name(
        audit_key(market.table(table).drop("_id"), key_cols).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key_cols in _ASSUMED_KEYS.items()
    )


def bronze_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values, whose rows a left join would drop or fill with nulls."""
    market = Marketplace(spark, data_dir)
    orphans = []
    for (parent_table, parent_column), foreign_keys in _FOREIGN_KEYS.items():
        values = union_by_name(
            _select_labelled_values(market, table, column, "missing_value")
            for table, column in foreign_keys
        )
        value_counts = values.groupBy(*values.columns).agg(
            count("*").alias("row_count")
        )
        parent_keys = (
            market.table(parent_table)
            .select(col(parent_column).alias("missing_value"))
            .distinct()
        )
        orphans.append(
            value_counts.join(parent_keys, "missing_value", "left_anti").select(
                *value_counts.columns
            )
        )
    return union_by_name(orphans)


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate translations per product category, with the number of items affected.

    `coverage` is, in order of precedence: conflicting (multiple distinct translations), repeated (multiple
    documents), translated, near_match (only case or leading/trailing spaces differ) or missing.
    """
    market = Marketplace(spark, data_dir)
    category_col = "product_category_name"
    english_col = "product_category_name_english"
    normalized_name = lower(trim(category_col)).alias("loose_name")

    item_counts = market.items("product_id").groupBy("product_id").count()
    categories = (
        market.products(category_col)
        .dropna()
        .join(item_counts, "product_id", "left")
        .groupBy(category_col)
        .agg(count("*").alias("product_count"), F.sum("count").alias("item_count"))
    )
    translations = market.table("category_translations")
    exact_matches = translations.groupBy(category_col).agg(
        count("*").alias("document_count"),
        count_distinct(english_col).alias("translation_count"),
    )
    near_matches = (
        translations.dropna(subset=english_col)
        .select(normalized_name, lit(True).alias("has_near_match"))
        .distinct()
    )
    coverage = (
        when(col("translation_count") > 1, "conflicting")
        .when(col("document_count") > 1, "repeated")
        .when(col("translation_count") == 1, "translated")
        .when(col("has_near_match"), "near_match")
        .otherwise("missing")
    )
    joined = (
        categories.join(exact_matches, category_col, "left")
        .select("*", normalized_name)
        .join(near_matches, "loose_name", "left")
    )
    return joined.fillna(0).select(
        category_col,
        "product_count",
        "item_count",
        "document_count",
        "translation_count",
        coverage.alias("coverage"),
    )


def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys that account for at least `share` of a join key's non-null rows, without counting every value.

    A fixed-size frequent-items sketch yields a few hundred candidates with no false negatives. Only the
    candidates are then counted, so the reported counts are exact and the shuffle is minimal.
    """
    market = Marketplace(spark, data_dir)
    tagged_values = []
    for table, column in _JOIN_KEYS:
        values = _select_labelled_values(market, table, column, "value")
        # The sketch holds at most 2 / share values, which bounds the broadcast size.
        candidates = values.freqItems(["value"], share / 2).select(
            explode("value_freqItems").alias("key_value")
        )
        joined = values.join(
            broadcast(candidates), col("value") == col("key_value"), "left"
        )
        tagged_values.append(joined.drop("value"))

    counts = (
        union_by_name(tagged_values)
        .groupBy("table_name", "column_name", "key_value")
        .agg(count("*").alias("row_estimate"))
    )
    total = F.sum("row_estimate").over(Window.partitionBy("table_name", "column_name"))
    return counts.withColumn("total_rows", total).where(
        isnotnull("key_value") & (col("row_estimate") / col("total_rows") >= share)
    )


def _select_labelled_values(
    market: Marketplace, table: str, column: str, alias: str
) -> DataFrame:
    values = market.table(table).select(lit(table), lit(column), column)
    return values.toDF("table_name", "column_name", alias).where(isnotnull(alias))
