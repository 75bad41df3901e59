-- Every header cell of each upload, with its normalised name.
-- uses: upload_grid
SELECT request_id, user_id, received_at, data_type, place, value AS raw_name,
    CASE WHEN plain = 'date' OR (plain = 'date_time' AND data_type = 'health') THEN 'date_time_pst'
        WHEN plain IN ('start', 'end') THEN plain || '_pst'
        ELSE plain END AS column_name
FROM (
    SELECT *, trim(regexp_replace(
        CASE WHEN data_type = 'health' THEN replace(lower(value), 'º', '') ELSE lower(value) END,
        '[ ()/\-\[\]_]+', '_', 'g'
    ), '_') AS plain
    FROM upload_grid
    WHERE line_no = 0
)
