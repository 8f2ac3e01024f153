SELECT order_id, order_status,
       coalesce(charged, 0) AS charged_cents,
       coalesce(paid, 0) AS paid_cents,
       paid_cents - charged_cents AS difference_cents,
       CASE
           WHEN paid IS NULL THEN 'no_payment'
           WHEN charged IS NULL THEN 'no_items'
           WHEN difference_cents > 1 THEN 'overpaid'
           WHEN difference_cents < -1 THEN 'underpaid'
       END AS finding
FROM (SELECT order_id, sum(price_cents + freight_cents)::BIGINT AS charged FROM items GROUP BY order_id)
FULL JOIN paid_per_order USING (order_id)
LEFT JOIN timed_orders USING (order_id)
WHERE finding IS NOT NULL
