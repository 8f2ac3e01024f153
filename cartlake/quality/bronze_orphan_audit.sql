SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL SELECT 'shop_customers', 'customer_zip_code_prefix', customer_zip_code_prefix
    FROM shop_customers ANTI JOIN geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL SELECT 'shop_sellers', 'seller_zip_code_prefix', seller_zip_code_prefix
    FROM shop_sellers ANTI JOIN geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
) AS orphans (table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
