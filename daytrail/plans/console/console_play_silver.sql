-- uses: valid_game_totals
SELECT * EXCLUDE (fetch_id, fetched_at, place, copy) FROM valid_game_totals WHERE copy = 1
