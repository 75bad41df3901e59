-- uses: valid_points, geocode_lookup, address_components
SELECT point.* EXCLUDE (request_id, position, received_at), "timestamp" AS timestamp_utc,
    address.formatted_address, address.place_id, country, state, county, city, postal_code
FROM valid_points AS point
JOIN geocode_lookup AS found USING (latitude, longitude)
LEFT JOIN address_components AS address ON address.geohash = found.matched_geohash
QUALIFY row_number() OVER (
    PARTITION BY user_id, device_id, "timestamp" ORDER BY received_at DESC, request_id DESC, position DESC
) = 1
