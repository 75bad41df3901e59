-- uses: location_elements
SELECT request_id, position, user_id, received_at,
    CASE WHEN json_type(p, '$.device_id') = 'VARCHAR' THEN p ->> '$.device_id' END AS device_id,
    CASE WHEN regexp_full_match(p ->> '$.timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(p ->> '$.timestamp' AS TIMESTAMPTZ) END AS "timestamp",
    "timestamp"::DATE AS date,
    latitude,
    longitude,
    CASE WHEN json_type(p, '$.speed') IS NULL THEN -1
        WHEN json_type(p, '$.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.speed')::DOUBLE END AS speed,
    CASE json_type(p, '$.motion')
        WHEN 'VARCHAR' THEN p ->> '$.motion'
        WHEN 'ARRAY' THEN coalesce(array_to_string(
            [(item ->> '$') FOR item IN json_extract(p, '$.motion[*]') IF json_type(item) = 'VARCHAR'], ','
        ), '') END AS motion,
    CASE WHEN json_type(p, '$.battery_state') = 'VARCHAR' THEN p ->> '$.battery_state' END AS battery_state,
    CASE WHEN json_type(p, '$.battery_level') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.battery_level')::DOUBLE END AS battery_level,
    CASE WHEN json_type(p, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.altitude')::DOUBLE END AS altitude,
    CASE WHEN json_type(p, '$.horizontal_accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.horizontal_accuracy')::DOUBLE END AS horizontal_accuracy,
    CASE WHEN json_type(p, '$.vertical_accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.vertical_accuracy')::DOUBLE END AS vertical_accuracy,
    CASE WHEN json_type(p, '$.speed_accuracy') IS NULL THEN -1
        WHEN json_type(p, '$.speed_accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.speed_accuracy')::DOUBLE END AS speed_accuracy,
    CASE WHEN json_type(p, '$.course') IS NULL THEN -1
        WHEN json_type(p, '$.course') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.course')::DOUBLE END AS course,
    CASE WHEN json_type(p, '$.course_accuracy') IS NULL THEN -1
        WHEN json_type(p, '$.course_accuracy') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (p ->> '$.course_accuracy')::DOUBLE END AS course_accuracy,
    CASE WHEN json_type(p, '$.wifi') IS NULL THEN ''
        WHEN json_type(p, '$.wifi') = 'VARCHAR' THEN p ->> '$.wifi' END AS wifi
FROM location_elements
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
