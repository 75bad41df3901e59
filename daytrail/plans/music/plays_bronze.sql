SELECT fetch_id, user_id, fetched_at, strftime(fetched_at, '%Y_%m_%d') AS folder,
    epoch_us(fetched_at - INTERVAL 6 HOUR) // 1000 AS after_ms,
    coalesce(len(played_items), 0) AS item_count,
    coalesce([item.track.name FOR item IN played_items], []) AS song_names
FROM play_fetches
