SELECT * EXCLUDE (_id) FROM shop_products LEFT JOIN category_translations USING (product_category_name)
