SELECT DISTINCT * FROM current_orders
