-- uses: artist_bronze
SELECT * FROM artist_fetches WHERE (artist_id, fetched_at::DATE) IN (SELECT (artist_id, fetch_date) FROM artist_bronze)
