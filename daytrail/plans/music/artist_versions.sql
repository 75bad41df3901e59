-- The versions of each artist, with the day on which each was first seen.
WITH daily AS (
    SELECT artist_id, fetched_at::DATE AS seen_on, coalesce(artist_name, 'Unknown') AS name,
        coalesce(genres, []) AS genres, coalesce(list_aggregate(genres, 'string_agg', ','), '') AS joined
    FROM artist_fetches
    WHERE artist_id <> ''
    QUALIFY row_number() OVER (PARTITION BY artist_id, seen_on ORDER BY fetched_at DESC, fetch_id DESC) = 1
), changed AS (
    SELECT * FROM daily
    WINDOW days AS (PARTITION BY artist_id ORDER BY seen_on)
    QUALIFY name IS DISTINCT FROM lag(name) OVER days OR joined <> lag(joined) OVER days
)
SELECT artist_id, seen_on, name, genres,
    CASE WHEN row_number() OVER days = 1 THEN DATE '1990-01-01' ELSE seen_on END AS start_date_scd,
    lead(seen_on, 1, DATE '9999-12-31') OVER days AS end_date_scd
FROM changed
WINDOW days AS (PARTITION BY artist_id ORDER BY seen_on)
