SELECT changed_at::DATE AS change_date,
       count(*) AS change_count,
       count(*) FILTER (lag_seconds > 3600) AS over_hour_count,
       count(*) FILTER (lag_seconds > 86400) AS over_day_count,
       count(*) FILTER (lag_seconds > 604800) AS over_week_count,
       max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT changed_at,
           (epoch_us(max(changed_at) OVER (ORDER BY change_id)) - epoch_us(changed_at)) // 1000000 AS lag_seconds
    FROM (SELECT DISTINCT * FROM order_changes)
)
GROUP BY change_date
