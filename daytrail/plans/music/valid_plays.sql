-- The plays that pass validation; copy 1 of each is the one that is kept.
-- uses: incoming_plays
SELECT *, row_number() OVER (
    PARTITION BY user_id, play_history_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC
) AS copy
FROM incoming_plays
WHERE COLUMNS(*) IS NOT NULL AND popularity BETWEEN 0 AND 100 AND total_tracks >= 1
