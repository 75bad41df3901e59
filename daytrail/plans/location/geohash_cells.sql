-- uses: location_features, surrounding_cells
SELECT chars AS "precision", geohash, count(*) AS points, count(DISTINCT user_id) AS users, neighbours
FROM location_features
JOIN (
    SELECT latitude, longitude, chars, arg_min(geohash, rank) AS geohash,
        list(geohash ORDER BY rank) FILTER (rank > 0) AS neighbours
    FROM surrounding_cells
    GROUP BY ALL
) USING (latitude, longitude)
GROUP BY ALL
