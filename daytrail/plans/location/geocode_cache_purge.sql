SELECT geohash, coordinates.lat, coordinates.lng, geocoding_data.formatted_address, geocoding_data.place_id,
    cached_at, expires_at
FROM geocode_cache
WHERE expires_at > TIMESTAMPTZ '2026-03-02 00:00:00+00'
