-- uses: location_features, geocode_lookup
SELECT arrival_date, count(*) AS unique_points,
    count(*) FILTER (match_rank = 0) AS own_cell_hits,
    count(*) FILTER (match_rank > 0) AS neighbour_hits,
    count(*) FILTER (match_rank IS NULL) AS misses,
    count(DISTINCT geohash) FILTER (match_rank IS NULL) AS missed_cells,
    count(match_rank) / count(*) AS hit_rate
FROM (SELECT DISTINCT received_at::DATE AS arrival_date, latitude, longitude FROM location_features)
JOIN geocode_lookup USING (latitude, longitude)
GROUP BY ALL
