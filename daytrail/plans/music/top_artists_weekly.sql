-- uses: plays_silver
SELECT *,
    row_number() OVER (PARTITION BY user_id, week_start ORDER BY plays DESC, total_ms DESC, artist_name)::INT AS rank,
    week_start = min(week_start) OVER (PARTITION BY user_id, artist_name) AS is_new
FROM (
    SELECT user_id, date_trunc('week', played_date)::DATE AS week_start, artist_name,
        count(*) AS plays, count(DISTINCT song_id) AS songs, sum(duration_ms)::BIGINT AS total_ms
    FROM (SELECT *, unnest(list_distinct(artist_names)) AS artist_name FROM plays_silver)
    WHERE artist_name <> ''
    GROUP BY ALL
)
QUALIFY rank <= 10
