SELECT DISTINCT coalesce(strftime(read_time(order_purchase_timestamp), '%Y-%m'), 'unknown') AS purchase_month,
       order_id, customer_id, order_delivered_customer_date
FROM (
    SELECT *, false AS is_current FROM shop_orders
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM current_orders
)
WHERE order_status = 'delivered' AND is_current = (purchase_month IN ('2024-10', '2024-11', '2024-12'))
