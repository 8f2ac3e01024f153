WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS pair_orders,
       count(*) / a.n AS confidence_a_to_b,
       count(*) / b.n AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
