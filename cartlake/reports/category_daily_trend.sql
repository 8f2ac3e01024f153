WITH daily AS (
    SELECT product_category_name, purchase_date, sum(price_cents)::BIGINT AS revenue_cents
    FROM sold_items LEFT JOIN products USING (product_id)
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, prior_28_days_cents > 0 AND 28 * revenue_cents > 3 * prior_28_days_cents AS is_spike
FROM (
    SELECT d.product_category_name, d.purchase_date, d.revenue_cents,
           (sum(e.revenue_cents) FILTER (d.purchase_date - e.purchase_date <= 6))::BIGINT AS week_cents,
           coalesce(sum(e.revenue_cents) FILTER (e.purchase_date < d.purchase_date), 0)::BIGINT AS prior_28_days_cents
    FROM daily AS d
    JOIN daily AS e
      ON e.product_category_name IS NOT DISTINCT FROM d.product_category_name
     AND d.purchase_date - e.purchase_date BETWEEN 0 AND 28
    GROUP BY ALL
)
