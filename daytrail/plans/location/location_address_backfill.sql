-- uses: location_silver, geocode_lookup, surrounding_cells, address_components
WITH answers AS (
    SELECT missed.geohash, min(entry.geohash) AS answer
    FROM geocode_lookup AS missed
    JOIN geocode_cache AS entry ON left(entry.geohash, 5) = left(missed.geohash, 5)
    WHERE match_rank IS NULL AND geocoding_data IS NOT NULL
    GROUP BY missed.geohash),
filled AS (
    SELECT latitude, longitude, min(rank) AS rank, arg_min(answer, rank) AS answer
    FROM surrounding_cells JOIN answers USING (geohash)
    GROUP BY latitude, longitude)
SELECT user_id, device_id, "timestamp", point.latitude, point.longitude,
    CASE WHEN match_rank IS NOT NULL THEN 'cache' WHEN rank = 0 THEN 'resolver' WHEN rank > 0 THEN 'neighbour'
        ELSE 'none' END AS address_source,
    address.formatted_address, address.place_id, address.country, address.state, address.county, address.city,
    address.postal_code
FROM location_silver AS point
JOIN geocode_lookup USING (latitude, longitude)
LEFT JOIN filled USING (latitude, longitude)
LEFT JOIN address_components AS address ON address.geohash = coalesce(matched_geohash, answer)
