SELECT order_id, customer_id, order_status,
       purchased_at AS order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date,
       delivered_at AS order_delivered_customer_date,
       promised_at AS order_estimated_delivery_date,
       delivery_days AS time_taken_to_deliver,
       customers.* EXCLUDE (customer_id),
       payments.* EXCLUDE (order_id, payment_cents),
       items.* EXCLUDE (order_id, price_cents, freight_cents),
       products.* EXCLUDE (product_id),
       sellers.* EXCLUDE (seller_id),
       product_category_name_english
FROM timed_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN items USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN latest_translations USING (product_category_name)
