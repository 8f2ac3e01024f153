WITH earlier AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
later AS (SELECT DISTINCT * FROM current_orders WHERE order_status = 'delivered'),
compared AS (
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'changed' END
               AS difference,
           concat_ws(
               ',',
               if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
               if(a.order_purchase_timestamp IS DISTINCT FROM b.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(a.order_approved_at IS DISTINCT FROM b.order_approved_at, 'order_approved_at', NULL),
               if(a.order_delivered_carrier_date IS DISTINCT FROM b.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(a.order_delivered_customer_date IS DISTINCT FROM b.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(a.order_estimated_delivery_date IS DISTINCT FROM b.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)
           ) AS unequal
    FROM earlier AS a FULL JOIN later AS b ON a.order_id = b.order_id
)
SELECT order_id, difference, CASE WHEN difference = 'changed' THEN unequal END AS changed_columns
FROM compared
WHERE difference <> 'changed' OR unequal <> ''
