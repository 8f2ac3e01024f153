WITH staged AS (
    SELECT purchase_month,
           epoch(date_trunc('second', purchased_at)) AS placed_at,
           epoch(date_trunc('second', order_approved_at)) AS approved_at,
           epoch(date_trunc('second', order_delivered_carrier_date)) AS shipped_at,
           epoch(date_trunc('second', delivered_at)) AS arrived_at,
           approved_at >= placed_at AS approved,
           approved AND shipped_at >= approved_at AS shipped,
           shipped AND arrived_at >= shipped_at AS arrived
    FROM timed_orders
    WHERE purchased_at IS NOT NULL
)
SELECT purchase_month,
       count(*) AS placed_count,
       count(*) FILTER (approved) AS approved_count,
       count(*) FILTER (shipped) AS shipped_count,
       count(*) FILTER (arrived) AS arrived_count,
       avg(approved_at - placed_at) FILTER (approved) / 3600 AS hours_to_approve,
       avg(shipped_at - approved_at) FILTER (shipped) / 3600 AS hours_to_ship,
       avg(arrived_at - shipped_at) FILTER (arrived) / 3600 AS hours_to_arrive
FROM staged
GROUP BY purchase_month
