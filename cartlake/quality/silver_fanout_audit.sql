SELECT order_id,
       count(*) AS silver_rows,
       coalesce(any_value(paid), 0) AS paid_cents,
       coalesce(sum(round(payment_value * 100)::BIGINT), 0)::BIGINT AS silver_paid_cents,
       coalesce(any_value(goods), 0)::BIGINT AS goods_cents,
       coalesce(sum(round(price * 100)::BIGINT), 0)::BIGINT AS silver_goods_cents
FROM order_lines
LEFT JOIN paid_per_order USING (order_id)
LEFT JOIN (SELECT order_id, sum(price_cents) AS goods FROM items GROUP BY order_id) USING (order_id)
GROUP BY order_id
HAVING count(*) > 1
