-- uses: incoming_plays
SELECT DISTINCT user_id, play_history_id, played_at, song_id
FROM incoming_plays
WHERE song_id IS NOT NULL AND played_at BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at
