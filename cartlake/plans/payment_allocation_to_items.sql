WITH charged AS (SELECT *, greatest(price_cents + freight_cents, 0) AS charge FROM items),
weighted AS (
    SELECT *, CASE WHEN max(charge) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE charge END AS weight FROM charged
),
scaled AS (
    SELECT order_id, order_item_id, seller_id,
           sum(weight) OVER (PARTITION BY order_id) AS whole,
           coalesce(paid, 0) * sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS up_to,
           up_to - coalesce(paid, 0)::HUGEINT * weight AS short_of
    FROM weighted LEFT JOIN paid_per_order USING (order_id)
)
-- Integer division cuts towards zero, so a negative remainder takes one off.
SELECT order_id, order_item_id, seller_id,
       ((up_to // whole - (up_to % whole < 0)::INTEGER) - (short_of // whole - (short_of % whole < 0)::INTEGER))::BIGINT
           AS allocated_cents
FROM scaled
