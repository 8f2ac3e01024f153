SELECT *, paid_cents / nullif(sum(paid_cents) OVER (PARTITION BY purchase_month), 0) AS month_share
FROM (
    SELECT purchase_month,
           lower(trim(payment_type, ' ')) AS payment_type,
           count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count,
           sum(payment_cents)::BIGINT AS paid_cents,
           avg(payment_installments) FILTER (payment_installments >= 1) AS mean_installments,
           count(*) FILTER (payment_installments > 1) AS financed_count
    FROM payments JOIN delivered_orders USING (order_id)
    GROUP BY 1, 2
)
