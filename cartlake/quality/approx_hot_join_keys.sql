SELECT table_name, column_name, key_value,
       count(*) AS row_estimate,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
) AS join_keys (table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY 200 * row_estimate >= total_rows
