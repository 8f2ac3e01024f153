SELECT * FROM order_items LEFT JOIN shop_products USING (product_id)
