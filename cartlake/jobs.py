"""Registry of jobs that run on a directory of marketplace tables, keyed by name.

Each job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write data also take
a `lake_root`; if it is omitted, they write to a new lake in the session's shared scratch directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartlake.models import (
    categories,
    clusters,
    delivery,
    demand,
    recommendations,
    review_text,
)
from cartlake.plans import (
    changes,
    gold,
    incremental,
    loading,
    marts,
    places,
    silver,
    single_joins,
)
from cartlake.quality import fanout, keys, orders, payment_lines, profiles
from cartlake.reports import (
    copurchases,
    customers,
    deliveries,
    extracts,
    reviews,
    sales,
    sellers,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loading.payments_csv_to_sql_table,
        silver.order_delivery_time,
        silver.delivered_order_lines,
        silver.silver_with_keys,
        single_joins.orders_with_customers,
        single_joins.orders_with_payments,
        single_joins.orders_with_items,
        single_joins.items_with_products,
        single_joins.items_with_sellers,
        single_joins.products_with_translations,
        gold.silver_serving_views,
        gold.silver_to_gold,
        marts.gold_order_facts,
        marts.gold_star_schema,
        marts.payment_allocation_to_items,
        places.zip_prefix_dimension,
        changes.gold_change_set,
        changes.order_status_history,
        incremental.orders_upsert,
        incremental.silver_incremental_refresh,
        incremental.gold_month_backfill,
        fanout.silver_fanout_audit,
        keys.bronze_key_audit,
        keys.bronze_orphan_audit,
        keys.translation_coverage,
        keys.approx_hot_join_keys,
        orders.order_timeline_violations,
        orders.payment_reconciliation,
        orders.item_price_outliers,
        orders.late_change_profile,
        payment_lines.payment_csv_quarantine,
        profiles.bronze_column_profile,
        copurchases.products_bought_together,
        copurchases.copurchase_product_groups,
        copurchases.copurchase_product_rank,
        copurchases.frequent_category_sets,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_order_sequence,
        customers.approx_distinct_buyers,
        deliveries.delivery_performance_by_state,
        deliveries.fulfilment_funnel,
        deliveries.open_order_backlog,
        deliveries.freight_by_distance,
        deliveries.nearest_seller_prefix,
        deliveries.approx_delivery_quantiles,
        extracts.stratified_order_sample,
        reviews.review_score_by_delay,
        reviews.review_terms_by_score,
        sales.monthly_revenue_growth,
        sales.revenue_cube,
        sales.category_daily_trend,
        sales.top_products_per_category,
        sales.product_revenue_pareto,
        sales.payment_mix_by_month,
        sellers.seller_scorecard,
        sellers.seller_rating_at_purchase,
        categories.product_category_imputation,
        clusters.delivery_hub_clusters,
        clusters.customer_segments,
        delivery.delivery_days_model,
        delivery.late_delivery_risk_model,
        delivery.open_order_outlook,
        demand.category_demand_forecast,
        recommendations.product_recommendations,
        review_text.review_sentiment_model,
        review_text.review_complaint_topics,
    )
}
