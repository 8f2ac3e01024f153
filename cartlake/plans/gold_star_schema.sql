SELECT order_id, order_item_id,
       coalesce(strftime(purchase_date, '%Y%m%d')::INTEGER, 0) AS date_key,
       coalesce(c.number, 0) AS customer_key,
       coalesce(p.number, 0) AS product_key,
       coalesce(s.number, 0) AS seller_key,
       price, freight_value
FROM sold_items
LEFT JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS number FROM customers) AS c
    USING (customer_id)
LEFT JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS number FROM products) AS p USING (product_id)
LEFT JOIN (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS number FROM sellers) AS s USING (seller_id)
