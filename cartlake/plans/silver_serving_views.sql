SELECT count(*) AS final_rows,
       count(*) FILTER (order_status = 'delivered') AS final_rows_delivered,
       count(*) FILTER (order_status = 'delivered') AS delivered_view_rows
FROM order_lines
