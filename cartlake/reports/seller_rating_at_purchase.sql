WITH order_sellers AS (SELECT DISTINCT order_id, seller_id FROM items WHERE seller_id IS NOT NULL),
answers AS (
    SELECT seller_id, review_score, review_answer_timestamp AS answered_at
    FROM order_sellers JOIN scored_reviews USING (order_id)
)
SELECT order_id, order_sellers.seller_id,
       count(review_score) AS prior_review_count,
       avg(review_score) AS prior_mean_score,
       count(*) FILTER (answered_at >= purchased_at - INTERVAL 90 DAY) AS recent_review_count,
       avg(review_score) FILTER (answered_at >= purchased_at - INTERVAL 90 DAY) AS recent_mean_score
FROM order_sellers
JOIN timed_orders USING (order_id)
LEFT JOIN answers ON answers.seller_id = order_sellers.seller_id AND answered_at < purchased_at
WHERE purchased_at IS NOT NULL
GROUP BY order_id, order_sellers.seller_id
