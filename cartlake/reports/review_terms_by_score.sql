SELECT term,
       count(*) AS review_count,
       count(*) FILTER (review_score IN (1, 2)) AS low_count,
       count(*) FILTER (review_score IN (4, 5)) AS high_count,
       avg(review_score) AS mean_score
FROM (
    SELECT review_score,
           unnest(list_distinct(list_concat(
               regexp_extract_all(lower(nfc_normalize(review_comment_title)), '\pL+'),
               regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+')
           ))) AS term
    FROM scored_reviews
)
GROUP BY term
HAVING count(*) >= 5
