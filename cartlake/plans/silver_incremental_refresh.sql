SELECT order_id, order_status,
       time_text(o.order_purchase_timestamp) AS order_purchase_timestamp,
       time_text(o.order_delivered_customer_date) AS order_delivered_customer_date,
       customer_state, payment_sequential, payment_value, order_item_id, price, seller_state,
       product_category_name_english
FROM current_orders AS o
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN order_items USING (order_id)
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN category_translations USING (product_category_name)
