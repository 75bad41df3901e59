-- uses: valid_plays, artist_versions
WITH plays AS (
    SELECT * FROM valid_plays WHERE copy = 1
), play_genres AS (
    SELECT DISTINCT user_id, play_history_id, unnest(genres) AS genre
    FROM (SELECT *, unnest(artist_ids) AS artist_id FROM plays)
    JOIN artist_versions USING (artist_id)
    WHERE start_date_scd <= played_date AND played_date < end_date_scd
)
SELECT user_id, date_trunc('week', played_date)::DATE AS week_start, coalesce(genre, 'unknown') AS genre,
    count(*) AS plays, sum(duration_seconds) AS seconds
FROM plays
LEFT JOIN (SELECT * FROM play_genres WHERE genre <> '') USING (user_id, play_history_id)
GROUP BY ALL
