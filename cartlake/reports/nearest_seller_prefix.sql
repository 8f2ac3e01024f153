WITH customer_areas AS (
    SELECT zip_prefix, latitude, longitude, count(*) AS customer_count
    FROM customers JOIN positions ON zip_prefix = customer_zip_code_prefix
    GROUP BY ALL
),
seller_areas AS (
    SELECT zip_prefix, latitude, longitude, count(*) AS seller_count
    FROM sellers JOIN positions ON zip_prefix = seller_zip_code_prefix
    GROUP BY ALL
),
distances AS (
    SELECT c.zip_prefix AS customer_zip_code_prefix, customer_count, s.zip_prefix AS seller_prefix, seller_count,
           abs(
               pow(sin(radians(c.latitude - s.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(c.longitude - s.longitude) / 2), 2)
           ) AS haversine,
           2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS km
    FROM customer_areas AS c LEFT JOIN seller_areas AS s ON true
)
SELECT customer_zip_code_prefix, customer_count,
       first(seller_prefix ORDER BY km, seller_prefix) AS nearest_prefix,
       min(km) AS nearest_km,
       coalesce(sum(seller_count) FILTER (km <= 50), 0)::BIGINT AS sellers_within_50_km
FROM distances
GROUP BY customer_zip_code_prefix, customer_count
