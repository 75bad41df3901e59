-- uses: surrounding_cells
SELECT latitude, longitude,
    first_value(cell.geohash) OVER (PARTITION BY latitude, longitude ORDER BY rank) AS geohash,
    entry.geohash AS matched_geohash,
    CASE WHEN entry.geohash IS NOT NULL THEN rank END AS match_rank,
    entry.geocoding_data.formatted_address,
    entry.geocoding_data.place_id
FROM surrounding_cells AS cell
LEFT JOIN geocode_cache AS entry
    ON entry.geohash = cell.geohash AND entry.expires_at > TIMESTAMPTZ '2026-03-02 00:00:00+00'
WHERE chars = 6
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY entry.geohash IS NULL, rank) = 1
