-- uses: location_features, geocode_lookup
SELECT geohash, coordinates.lat, coordinates.lng, cached_at, expires_at, false AS is_new
FROM geocode_cache
WHERE expires_at > TIMESTAMPTZ '2026-03-02 00:00:00+00'
UNION ALL
SELECT geohash, latitude, longitude, TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-04-01 00:00:00+00', true
FROM location_features
JOIN geocode_lookup USING (latitude, longitude)
WHERE match_rank IS NULL
QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY received_at DESC, request_id DESC, position DESC) = 1
