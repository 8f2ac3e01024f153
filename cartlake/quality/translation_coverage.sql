WITH categories AS (
    SELECT product_category_name, count(DISTINCT product_id) AS product_count, count(order_id) AS item_count
    FROM products LEFT JOIN items USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY product_category_name
),
documented AS (
    SELECT product_category_name, product_count, item_count,
           count(_id) AS document_count,
           count(DISTINCT product_category_name_english) AS translation_count
    FROM categories LEFT JOIN category_translations USING (product_category_name)
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN translation_count > 1 THEN 'conflicting'
           WHEN document_count > 1 THEN 'repeated'
           WHEN translation_count = 1 THEN 'translated'
           WHEN lower(trim(product_category_name, ' '))
               IN (SELECT lower(trim(product_category_name, ' ')) FROM latest_translations) THEN 'near_match'
           ELSE 'missing'
       END AS coverage
FROM documented
