SELECT grouping(purchase_month, customer_state, product_category_name)::INTEGER AS rolled_up,
       purchase_month, customer_state, product_category_name,
       count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       sum(price_cents)::BIGINT AS revenue_cents,
       sum(freight_cents)::BIGINT AS freight_cents
FROM sold_items
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, product_category_name)
HAVING count(*) > 0
