-- Each screen time report with the fields of its body, all null unless that is a JSON object.
WITH documents AS (
    SELECT request_id, user_id, received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM screen_reports
)
SELECT *,
    CASE WHEN doc IS NOT NULL AND json_type(doc, '$.device_type') IS NULL THEN 'iphone'
        WHEN json_type(doc, '$.device_type') = 'VARCHAR' THEN lower(doc ->> '$.device_type') END AS device_type,
    CASE WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN doc ->> '$.device_id' END AS device_id,
    CASE WHEN json_type(doc, '$.device_name') = 'VARCHAR' THEN doc ->> '$.device_name' END AS device_name,
    CASE WHEN json_type(doc, '$.usage_date') = 'VARCHAR' THEN doc ->> '$.usage_date' END AS day_text,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE) END AS stated_day,
    CASE WHEN json_type(doc, '$.updated_at') = 'VARCHAR' THEN doc ->> '$.updated_at' END AS time_text,
    CASE WHEN regexp_full_match(time_text,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        ELSE try_strptime(replace(time_text, chr(8239), ' '), '%b %-d, %Y at %-I:%M %p') END::TIMESTAMPTZ AS updated_at,
    CASE WHEN json_type(doc, '$.usage_seconds') IS NULL THEN 0
        WHEN json_type(doc, '$.usage_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.usage_seconds')::DOUBLE END AS seconds_number,
    trim(CASE WHEN json_type(doc, '$.usage_seconds') = 'VARCHAR' THEN doc ->> '$.usage_seconds' END) AS seconds_text,
    coalesce(json_extract(doc, '$.data[*]'), []) AS apps
FROM documents
