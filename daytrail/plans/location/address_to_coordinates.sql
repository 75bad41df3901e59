-- uses: location_silver
SELECT user_id, formatted_address, count(*) AS points, candidates, lat, lng
FROM location_silver
JOIN (
    SELECT geocoding_data.formatted_address, count(*) OVER address AS candidates, coordinates.lat, coordinates.lng
    FROM geocode_cache
    WINDOW address AS (PARTITION BY geocoding_data.formatted_address)
    QUALIFY row_number() OVER (address ORDER BY cached_at DESC, geohash) = 1
) USING (formatted_address)
GROUP BY ALL
