SELECT DISTINCT record_id, fetched_at::DATE - 1 AS partition_date, user_id, event_id, event_type,
    repo.name AS repository, created_at
FROM code_events
WHERE partition_date = (
    CASE WHEN regexp_full_match(created_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(created_at AS TIMESTAMPTZ) END
)::DATE
