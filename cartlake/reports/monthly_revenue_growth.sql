WITH monthly AS (
    SELECT purchase_month,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS buyer_count,
           sum(price_cents)::BIGINT AS revenue_cents
    FROM sold_items
    WHERE purchase_month IS NOT NULL
    GROUP BY purchase_month
)
SELECT m.*,
       (sum(m.revenue_cents) OVER (ORDER BY m.purchase_month))::BIGINT AS running_revenue_cents,
       m.revenue_cents / nullif(month_ago.revenue_cents, 0) AS previous_month_ratio,
       m.revenue_cents / nullif(year_ago.revenue_cents, 0) AS previous_year_ratio
FROM monthly AS m
LEFT JOIN monthly AS month_ago ON month_ago.purchase_month = m.purchase_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.purchase_month = m.purchase_month - INTERVAL 12 MONTH
