SELECT o.order_id, customer_id, customer_state, purchase_date, delivery_days,
       (SELECT count(*) FROM items WHERE items.order_id = o.order_id) AS item_count,
       (SELECT count(DISTINCT seller_id) FROM items WHERE items.order_id = o.order_id) AS seller_count,
       coalesce(payment_count, 0) AS payment_count,
       coalesce((SELECT sum(price_cents) FROM items WHERE items.order_id = o.order_id), 0)::BIGINT AS goods_cents,
       coalesce((SELECT sum(freight_cents) FROM items WHERE items.order_id = o.order_id), 0)::BIGINT AS freight_cents,
       coalesce(paid, 0) AS paid_cents,
       review_score
FROM delivered_orders AS o
LEFT JOIN customers USING (customer_id)
LEFT JOIN paid_per_order USING (order_id)
LEFT JOIN latest_scores USING (order_id)
