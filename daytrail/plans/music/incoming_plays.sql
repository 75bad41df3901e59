-- Every element of every play response, in the columns of the plays table.
SELECT fetch_id, fetched_at, place, user_id,
    md5(item.played_at || '_' || item.track.id) AS play_history_id,
    CASE WHEN regexp_full_match(item.played_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(item.played_at AS TIMESTAMPTZ) END AS played_at,
    played_at::DATE AS played_date,
    item.track.duration_ms / 1000 AS duration_seconds,
    item.track.duration_ms,
    [artist.name FOR artist IN item.track.artists] AS artist_names,
    [artist.id FOR artist IN item.track.artists] AS artist_ids,
    item.track.id AS song_id,
    item.track.name AS song_name,
    item.track.album.name AS album_name,
    item.track.popularity,
    item.track.explicit AS is_explicit,
    item.track.album.release_date AS song_release_date,
    len(item.track.album.available_markets) AS no_of_available_markets,
    item.track.album.album_type,
    item.track.album.total_tracks
FROM (SELECT *, unnest(played_items) AS item, generate_subscripts(played_items, 1) AS place FROM play_fetches)
