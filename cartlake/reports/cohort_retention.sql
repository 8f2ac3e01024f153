WITH cohorts AS (SELECT customer_id, min(purchase_month) AS cohort_month FROM delivered_orders GROUP BY customer_id)
SELECT cohort_month,
       date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM delivered_orders
JOIN cohorts USING (customer_id)
JOIN (SELECT cohort_month, count(customer_id) AS cohort_size FROM cohorts GROUP BY cohort_month) USING (cohort_month)
WHERE purchase_month IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
