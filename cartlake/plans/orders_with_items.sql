SELECT * FROM shop_orders LEFT JOIN order_items USING (order_id)
