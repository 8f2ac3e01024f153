WITH RECURSIVE
links AS (
    SELECT a.product_id AS source, b.product_id AS target
    FROM baskets a JOIN baskets b USING (order_id)
    GROUP BY ALL
    HAVING count(*) >= 2
),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin FROM baskets
    UNION
    SELECT target, origin FROM reached JOIN links ON source = product_id WHERE origin < target
),
grouped AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped
