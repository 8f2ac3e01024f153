SELECT * EXCLUDE (order_id, customer_id, product_id, seller_id) FROM order_lines WHERE order_status = 'delivered'
