WITH spans AS (
    SELECT customer_state,
           purchase_date AS opened,
           CASE WHEN delivered_at::DATE < purchase_date THEN purchase_date ELSE delivered_at::DATE END AS closed
    FROM timed_orders LEFT JOIN customers USING (customer_id)
    WHERE purchase_date IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
),
report_days AS (
    SELECT customer_state, opened AS report_date FROM spans
    UNION
    SELECT customer_state, closed FROM spans WHERE closed IS NOT NULL
)
SELECT d.customer_state, report_date,
       count(*) FILTER (opened = report_date) AS opened_count,
       count(*) FILTER (closed = report_date) AS closed_count,
       count(*) FILTER (opened <= report_date AND (closed IS NULL OR closed > report_date)) AS open_count
FROM report_days AS d JOIN spans ON spans.customer_state IS NOT DISTINCT FROM d.customer_state
GROUP BY d.customer_state, report_date
