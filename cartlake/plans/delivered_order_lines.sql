SELECT * FROM order_lines WHERE order_status = 'delivered'
