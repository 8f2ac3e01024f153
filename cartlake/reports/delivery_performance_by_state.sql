SELECT customer_state,
       count(*) AS order_count,
       avg(delivery_days) AS mean_days,
       list(delivery_days ORDER BY delivery_days)[(50 * count(*) + 99) // 100] AS median_days,
       list(delivery_days ORDER BY delivery_days)[(90 * count(*) + 99) // 100] AS p90_days,
       list(delivery_days ORDER BY delivery_days)[(99 * count(*) + 99) // 100] AS p99_days,
       count(*) FILTER (delay_days > 0) AS late_count,
       avg((delay_days > 0)::INTEGER) AS late_share
FROM delivered_orders LEFT JOIN customers USING (customer_id)
WHERE delivery_days IS NOT NULL
GROUP BY customer_state
