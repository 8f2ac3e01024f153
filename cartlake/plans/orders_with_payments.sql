SELECT * FROM shop_orders LEFT JOIN order_payments USING (order_id)
