WITH RECURSIVE
held AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM baskets JOIN products USING (product_id)
    WHERE product_category_name IS NOT NULL
),
totals AS (SELECT count(DISTINCT order_id) AS basket_count FROM held),
-- Each basket with each frequent set in it. A set grows by a category that sorts after its last one.
contained AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS names FROM held
    UNION ALL
    SELECT order_id, list_append(names, category)
    FROM contained JOIN held USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category) >= (SELECT greatest(3, basket_count / 500) FROM totals)
)
SELECT array_to_string(names, '|') AS categories,
       len(names)::INTEGER AS set_size,
       count(*) AS order_count,
       count(*) / (SELECT basket_count FROM totals) AS support
FROM contained
WHERE len(names) > 0
GROUP BY names
