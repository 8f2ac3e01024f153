WITH folded AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix,
           trim(regexp_replace(strip_accents(lower(geolocation_city)), ' +', ' ', 'g'), ' ') AS city,
           upper(trim(geolocation_state, ' ')) AS state
    FROM points
),
cities AS (
    SELECT zip_prefix, city FROM folded WHERE city <> '' GROUP BY zip_prefix, city
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) = 1
),
states AS (
    SELECT zip_prefix, state FROM folded WHERE state <> '' GROUP BY zip_prefix, state
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) = 1
)
SELECT zip_prefix, coalesce(point_count, 0) AS point_count, latitude, longitude, city, state
FROM (SELECT DISTINCT zip_prefix FROM folded)
LEFT JOIN positions USING (zip_prefix)
LEFT JOIN cities USING (zip_prefix)
LEFT JOIN states USING (zip_prefix)
