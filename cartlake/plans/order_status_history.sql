WITH flagged AS (
    SELECT *,
           change_type <> 'delete' AND (
               coalesce(lag(change_type) OVER in_time, 'delete') = 'delete'
               OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
           ) AS starts
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, change_id)
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to
    FROM flagged
    WHERE starts OR change_type = 'delete'
)
SELECT order_id,
       (row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id))::INTEGER AS period_number,
       order_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE starts
