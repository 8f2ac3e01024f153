SELECT order_id, 'unreadable_time' AS violation
FROM timed_orders
WHERE (order_purchase_timestamp IS NOT NULL AND purchased_at IS NULL)
   OR (order_delivered_customer_date IS NOT NULL AND delivered_at IS NULL)
   OR (order_estimated_delivery_date IS NOT NULL AND promised_at IS NULL)
UNION ALL
SELECT order_id, 'no_purchase_time' FROM timed_orders WHERE purchased_at IS NULL
UNION ALL
SELECT order_id, 'unknown_status'
FROM timed_orders
WHERE coalesce(order_status, '')
    NOT IN ('created', 'approved', 'shipped', 'delivered', 'canceled', 'unavailable', 'returned')
UNION ALL
SELECT order_id, 'delivered_without_date' FROM delivered_orders WHERE delivered_at IS NULL
UNION ALL
SELECT order_id, 'out_of_sequence'
FROM timed_orders
WHERE order_approved_at < purchased_at
   OR order_delivered_carrier_date < purchased_at
   OR order_delivered_carrier_date < order_approved_at
   OR delivered_at < purchased_at
   OR delivered_at < order_approved_at
   OR delivered_at < order_delivered_carrier_date
