WITH priced AS (
    SELECT order_id, order_item_id, product_category_name, price_cents
    FROM items JOIN products USING (product_id)
    WHERE price IS NOT NULL
),
usual AS (
    SELECT product_category_name, list(price_cents ORDER BY price_cents)[(count(*) + 1) // 2] AS median_cents
    FROM priced
    GROUP BY product_category_name
)
SELECT *,
       CASE WHEN price_cents > 10 * median_cents THEN 'high' WHEN 10 * price_cents < median_cents THEN 'low' END
           AS direction
FROM priced JOIN usual USING (product_category_name)
WHERE direction IS NOT NULL
