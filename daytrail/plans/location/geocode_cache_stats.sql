SELECT count(*) AS total_entries,
    count(*) FILTER (expires_at > TIMESTAMPTZ '2026-03-02 00:00:00+00') AS valid_entries,
    total_entries - valid_entries AS expired_entries,
    6 AS cache_precision,
    30 AS ttl_days
FROM geocode_cache
