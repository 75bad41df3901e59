WITH arrivals AS (
    SELECT * FROM (
        SELECT 'location_batches' AS source, user_id, received_at AS arrival FROM location_batches
        UNION ALL SELECT 'play_fetches', user_id, fetched_at FROM play_fetches
        UNION ALL SELECT 'console_fetches', user_id, fetched_at FROM console_fetches
        UNION ALL SELECT 'code_events', user_id, fetched_at FROM code_events
        UNION ALL SELECT 'screen_reports', user_id, received_at FROM screen_reports
        UNION ALL SELECT 'health_uploads', user_id, received_at FROM health_uploads
        UNION ALL SELECT 'usage_sessions', user_id, synced_at FROM usage_sessions
    )
    WHERE arrival < TIMESTAMPTZ '2026-03-02 00:00:00+00'
), seen AS (
    SELECT source, user_id, max(arrival) AS last_arrival, list(DISTINCT arrival::DATE) AS days
    FROM arrivals
    GROUP BY ALL
), missing AS (
    SELECT source, user_id, day - (row_number() OVER (PARTITION BY source, user_id ORDER BY day))::INT AS gap
    FROM (SELECT *, DATE '2026-03-02' - unnest(range(1, 31))::INT AS day FROM seen)
    WHERE NOT list_contains(days, day)
)
SELECT source, user_id, last_arrival, (DATE '2026-03-02' - last_arrival::DATE)::INT AS days_behind,
    coalesce(sum(length), 0)::INT AS missing_days, coalesce(max(length), 0)::INT AS longest_gap_days
FROM seen
LEFT JOIN (SELECT source, user_id, gap, count(*) AS length FROM missing GROUP BY ALL) USING (source, user_id)
GROUP BY source, user_id, last_arrival
