SELECT * REPLACE (
           time_text(o.order_purchase_timestamp) AS order_purchase_timestamp,
           time_text(o.order_delivered_customer_date) AS order_delivered_customer_date,
           time_text(o.order_estimated_delivery_date) AS order_estimated_delivery_date
       ),
       date_diff('day', read_time(o.order_purchase_timestamp)::DATE, read_time(o.order_delivered_customer_date)::DATE)
           ::INTEGER AS time_taken_to_deliver
FROM shop_orders AS o
