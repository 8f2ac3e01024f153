WITH buyers AS (
    SELECT customer_id,
           (max(max(purchase_date)) OVER () - max(purchase_date))::INTEGER AS recency_days,
           count(*) AS order_count,
           coalesce(sum(paid), 0)::BIGINT AS paid_cents
    FROM delivered_orders LEFT JOIN paid_per_order USING (order_id)
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
