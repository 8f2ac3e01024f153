-- The views that the definition of any job may use.
WITH
timed_orders AS (
    SELECT *,
           purchased_at::DATE AS purchase_date,
           date_trunc('month', purchased_at)::DATE AS purchase_month,
           (delivered_at::DATE - purchased_at::DATE)::INTEGER AS delivery_days,
           (delivered_at::DATE - promised_at::DATE)::INTEGER AS delay_days
    FROM (
        SELECT DISTINCT *,
               read_time(order_purchase_timestamp) AS purchased_at,
               read_time(order_delivered_customer_date) AS delivered_at,
               read_time(order_estimated_delivery_date) AS promised_at
        FROM shop_orders
    )
),
delivered_orders AS (SELECT * FROM timed_orders WHERE order_status = 'delivered'),
items AS (
    SELECT DISTINCT *,
           coalesce(round(price * 100), 0)::BIGINT AS price_cents,
           coalesce(round(freight_value * 100), 0)::BIGINT AS freight_cents
    FROM order_items
),
sold_items AS (SELECT * FROM items JOIN delivered_orders USING (order_id)),
payments AS (SELECT DISTINCT *, coalesce(round(payment_value * 100), 0)::BIGINT AS payment_cents FROM order_payments),
paid_per_order AS (
    SELECT order_id, count(*) AS payment_count, sum(payment_cents)::BIGINT AS paid
    FROM payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
customers AS (SELECT DISTINCT * FROM shop_customers),
sellers AS (SELECT DISTINCT * FROM shop_sellers),
products AS (SELECT DISTINCT * FROM shop_products),
scored_reviews AS (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
latest_scores AS (
    SELECT order_id, review_score
    FROM scored_reviews
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC
    ) = 1
),
latest_translations AS (
    SELECT product_category_name, product_category_name_english, _id AS source_id
    FROM category_translations
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY _id DESC) = 1
),
points AS (SELECT DISTINCT * FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
positions AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix,
           count(*) AS point_count,
           median(geolocation_lat) AS latitude,
           median(geolocation_lng) AS longitude
    FROM points
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY geolocation_zip_code_prefix
),
baskets AS (SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id IS NOT NULL),
current_orders AS (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM shop_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at), change_id
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
),
order_lines AS (
    SELECT * EXCLUDE (_id) REPLACE (
               time_text(order_purchase_timestamp) AS order_purchase_timestamp,
               time_text(order_delivered_customer_date) AS order_delivered_customer_date,
               time_text(order_estimated_delivery_date) AS order_estimated_delivery_date
           )
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN order_payments USING (order_id)
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_sellers USING (seller_id)
    LEFT JOIN category_translations USING (product_category_name)
),
split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS has_five_fields,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
           ) AS fields
    FROM payment_lines
),
judged_lines AS (
    SELECT *,
           CASE
               WHEN trim(line_text, ' ') = '' THEN 'blank'
               WHEN line_text = 'order_id,payment_sequential,payment_type,payment_installments,payment_value'
                   THEN 'header'
               WHEN NOT has_five_fields THEN 'shape'
               WHEN length(fields[1]) > 50 OR length(fields[3]) > 20 THEN 'too_long'
               WHEN NOT regexp_full_match(fields[2], '-?\d+') OR NOT regexp_full_match(fields[4], '-?\d+')
                   OR try_cast(fields[2] AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
                   OR try_cast(fields[4] AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_integer'
               WHEN NOT regexp_full_match(fields[5], '-?\d+(\.\d+)?') THEN 'bad_amount'
           END AS reason
    FROM split_lines
)
