WITH earning AS (
    SELECT product_id, sum(price_cents)::BIGINT AS revenue_cents
    FROM sold_items
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING revenue_cents > 0
),
ranked AS (
    SELECT *,
           row_number() OVER best_first AS sales_rank,
           sum(revenue_cents) OVER best_first AS reached,
           sum(revenue_cents) OVER () AS total
    FROM earning
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, sales_rank,
       reached / total AS cumulative_share,
       CASE
           WHEN 100 * (reached - revenue_cents) < 80 * total THEN 'A'
           WHEN 100 * (reached - revenue_cents) < 95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
