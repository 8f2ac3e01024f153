WITH sales AS (
    SELECT seller_id,
           count(*) AS item_count,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS buyer_count,
           sum(price_cents)::BIGINT AS revenue_cents,
           avg((order_delivered_carrier_date > shipping_limit_date)::INTEGER) AS late_handover_share
    FROM sold_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
),
feedback AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT order_id, seller_id FROM sold_items) JOIN scored_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT sales.*, seller_state, coalesce(reviews, 0) AS review_count, mean_review_score
FROM sales LEFT JOIN sellers USING (seller_id) LEFT JOIN feedback USING (seller_id)
