WITH routed AS (
    SELECT freight_value, delivery_days,
           abs(
               pow(sin(radians(c.latitude - s.latitude) / 2), 2)
               + cos(radians(c.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(c.longitude - s.longitude) / 2), 2)
           ) AS haversine,
           2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS km
    FROM sold_items
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN positions AS c ON c.zip_prefix = customer_zip_code_prefix
    LEFT JOIN positions AS s ON s.zip_prefix = seller_zip_code_prefix
)
SELECT (floor(km / 100) * 100)::INTEGER AS band_km,
       count(*) AS item_count,
       avg(km) AS mean_km,
       avg(freight_value) AS mean_freight,
       avg(delivery_days) AS mean_delivery_days
FROM routed
GROUP BY band_km
