SELECT product_category_name, product_category_name_english,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue_cents DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, unit_count, revenue_cents
FROM (SELECT product_id, count(*) AS unit_count, sum(price_cents)::BIGINT AS revenue_cents FROM sold_items GROUP BY ALL)
JOIN products USING (product_id)
LEFT JOIN latest_translations USING (product_category_name)
WHERE product_category_name IS NOT NULL
QUALIFY sales_rank <= 10
