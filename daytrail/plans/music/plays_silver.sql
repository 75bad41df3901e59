-- uses: valid_plays
SELECT * EXCLUDE (fetch_id, fetched_at, place, artist_ids, copy) FROM valid_plays WHERE copy = 1
