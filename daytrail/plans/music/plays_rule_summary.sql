-- uses: incoming_plays
SELECT outcome[1] AS column_name, outcome[2] AS rule, checked_rows, outcome[3] AS failed_rows, failed_rows = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows, unnest([
        ('played_at', 'not_null', count(*) FILTER (played_at IS NULL)),
        ('duration_ms', 'not_null', count(*) FILTER (duration_ms IS NULL)),
        ('artist_names', 'not_null', count(*) FILTER (artist_names IS NULL)),
        ('song_id', 'not_null', count(*) FILTER (song_id IS NULL)),
        ('song_name', 'not_null', count(*) FILTER (song_name IS NULL)),
        ('album_name', 'not_null', count(*) FILTER (album_name IS NULL)),
        ('popularity', 'not_null', count(*) FILTER (popularity IS NULL)),
        ('is_explicit', 'not_null', count(*) FILTER (is_explicit IS NULL)),
        ('song_release_date', 'not_null', count(*) FILTER (song_release_date IS NULL)),
        ('no_of_available_markets', 'not_null', count(*) FILTER (no_of_available_markets IS NULL)),
        ('album_type', 'not_null', count(*) FILTER (album_type IS NULL)),
        ('total_tracks', 'not_null', count(*) FILTER (total_tracks IS NULL)),
        ('popularity', 'range', count(*) FILTER (popularity NOT BETWEEN 0 AND 100)),
        ('total_tracks', 'range', count(*) FILTER (total_tracks < 1)),
        ('album_type', 'one_of', count(*) FILTER (album_type NOT IN ('album', 'single', 'compilation')))
    ]) AS outcome
    FROM incoming_plays
)
