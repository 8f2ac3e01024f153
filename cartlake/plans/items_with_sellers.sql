SELECT * FROM order_items LEFT JOIN shop_sellers USING (seller_id)
