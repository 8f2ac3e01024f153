SELECT delay_days,
       count(*) AS order_count,
       count(*) FILTER (review_score = 1) AS score_1_count,
       count(*) FILTER (review_score = 2) AS score_2_count,
       count(*) FILTER (review_score = 3) AS score_3_count,
       count(*) FILTER (review_score = 4) AS score_4_count,
       count(*) FILTER (review_score = 5) AS score_5_count,
       avg(review_score) AS mean_score
FROM delivered_orders JOIN latest_scores USING (order_id)
GROUP BY delay_days
