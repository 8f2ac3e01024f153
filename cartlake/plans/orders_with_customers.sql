SELECT * FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
