WITH keyed AS (
    SELECT 'shop_orders' AS table_name, [order_id] AS key, to_json(t) AS content FROM shop_orders AS t
    UNION ALL SELECT 'shop_customers', [customer_id], to_json(t) FROM shop_customers AS t
    UNION ALL SELECT 'shop_products', [product_id], to_json(t) FROM shop_products AS t
    UNION ALL SELECT 'shop_sellers', [seller_id], to_json(t) FROM shop_sellers AS t
    UNION ALL SELECT 'order_items', [order_id, order_item_id::VARCHAR], to_json(t)
    FROM (SELECT * REPLACE (price + 0.0 AS price, freight_value + 0.0 AS freight_value) FROM order_items) AS t
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential::VARCHAR], to_json(t)
    FROM (SELECT * REPLACE (payment_value + 0.0 AS payment_value) FROM order_payments) AS t
    UNION ALL SELECT 'order_reviews', [review_id], to_json(t) FROM order_reviews AS t
    UNION ALL SELECT 'category_translations', [product_category_name], to_json([product_category_name_english])
    FROM category_translations
),
per_key AS (
    SELECT table_name, list_count(key) = len(key) AS is_whole, count(*) AS n, count(DISTINCT content) AS versions
    FROM keyed
    GROUP BY table_name, key
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole) AS distinct_keys,
       count(*) FILTER (is_whole AND n > 1) AS repeated_keys,
       count(*) FILTER (is_whole AND versions > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (is_whole), 0) AS max_rows_per_key
FROM (
    VALUES ('shop_orders'), ('shop_customers'), ('shop_products'), ('shop_sellers'),
           ('order_items'), ('order_payments'), ('order_reviews'), ('category_translations')
) AS audited (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
