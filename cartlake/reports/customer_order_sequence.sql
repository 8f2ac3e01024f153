SELECT order_id, customer_id,
       row_number() OVER in_time AS order_number,
       (purchase_date - lag(purchase_date) OVER in_time)::INTEGER AS days_since_previous,
       coalesce(paid, 0) AS paid_cents,
       (sum(coalesce(paid, 0)) OVER in_time)::BIGINT AS lifetime_cents
FROM delivered_orders LEFT JOIN paid_per_order USING (order_id)
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY purchased_at, order_id)
