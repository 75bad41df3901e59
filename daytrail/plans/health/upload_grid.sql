-- Every cell of the CSV file inside each upload; the header is line 0.
-- uses: upload_lines
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS n
    FROM upload_lines
    WHERE data_type IN ('health', 'workout')
), kept AS (
    SELECT * FROM numbered
    WINDOW upload AS (PARTITION BY request_id)
    QUALIFY n >= coalesce(min(n) FILTER (regexp_matches(line, '^(Date|Date/Time|Type),')) OVER upload, 1)
        AND n < coalesce(max(n) FILTER (starts_with(line, '--Boundary')) OVER upload, n + 1)
), split AS (
    SELECT *, (n - min(n) FILTER (trim(line) <> '') OVER (PARTITION BY request_id))::INT AS line_no,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM kept
)
SELECT request_id, user_id, received_at, data_type, line_no, place,
    CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END AS value
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM split WHERE line_no >= 0)
