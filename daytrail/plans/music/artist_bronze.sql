SELECT fetched_at::DATE AS fetch_date, artist_id, artist_name, genres, popularity
FROM artist_fetches
WHERE artist_id <> '' AND EXISTS (
    SELECT 1
    FROM (
        SELECT played_on, unnest(item.track.artists) AS artist
        FROM (SELECT fetched_at::DATE AS played_on, unnest(played_items) AS item FROM play_fetches)
    )
    WHERE played_on = fetched_at::DATE AND artist.id = artist_id
)
QUALIFY row_number() OVER (PARTITION BY fetch_date, artist_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
