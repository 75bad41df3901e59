-- uses: upload_csv_cells, upload_schema_check
WITH lines AS (
    SELECT request_id, map(list(column_name), list(value)) AS cell
    FROM upload_csv_cells
    WHERE request_id IN (SELECT request_id FROM upload_schema_check WHERE bad_numbers = 0)
    GROUP BY request_id, line_no
), keys AS (
    SELECT DISTINCT data_type, received_at::DATE - 1 AS partition_date, user_id,
        CASE WHEN data_type = 'health'
                AND strftime(try_cast(cell['date_time_pst'] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell['date_time_pst']
            THEN cell['date_time_pst']::TIMESTAMP
            WHEN data_type = 'workout' AND cell['type'] IS NOT NULL
                AND strftime(try_cast(cell['start_pst'] AS TIMESTAMP), '%Y-%m-%d %H:%M') = cell['start_pst']
                AND strftime(try_cast(cell['end_pst'] AS TIMESTAMP), '%Y-%m-%d %H:%M') = cell['end_pst']
            THEN cell['start_pst']::TIMESTAMP END AS moment
    FROM health_uploads
    LEFT JOIN lines USING (request_id)
    WHERE data_type IN ('health', 'workout')
)
SELECT data_type, partition_date, strftime(partition_date + 1, '%Y_%m_%d') AS source_folder,
    count(moment) AS row_count, min(moment) AS min_date_pst, max(moment) AS max_date_pst,
    count(*) FILTER (moment::DATE < partition_date) AS late_rows,
    count(*) FILTER (moment::DATE > partition_date) AS early_rows
FROM keys
GROUP BY data_type, partition_date
