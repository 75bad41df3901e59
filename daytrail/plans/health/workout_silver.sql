-- uses: upload_csv_cells, upload_schema_check
WITH typed AS (
    SELECT request_id, line_no, received_at, cell.user_id,
        max(value) FILTER (column_name = 'type') AS type,
        max(value) FILTER (column_name = 'start_pst') AS start_text,
        max(value) FILTER (column_name = 'end_pst') AS end_text,
        max(value) FILTER (column_name = 'duration') AS duration,
        max(value) FILTER (column_name = 'total_energy_kcal')::DOUBLE AS total_energy_kcal,
        max(value) FILTER (column_name = 'active_energy_kcal')::DOUBLE AS active_energy_kcal,
        max(value) FILTER (column_name = 'max_heart_rate_bpm')::DOUBLE AS max_heart_rate_bpm,
        max(value) FILTER (column_name = 'avg_heart_rate_bpm')::DOUBLE AS avg_heart_rate_bpm,
        max(value) FILTER (column_name = 'distance_km')::DOUBLE AS distance_km,
        max(value) FILTER (column_name = 'avg_speed_km_hr')::DOUBLE AS avg_speed_km_hr,
        max(value) FILTER (column_name = 'step_count_count')::DOUBLE AS step_count_count,
        max(value) FILTER (column_name = 'step_cadence_spm')::DOUBLE AS step_cadence_spm,
        max(value) FILTER (column_name = 'swimming_stroke_count_count')::DOUBLE AS swimming_stroke_count_count,
        max(value) FILTER (column_name = 'swim_stoke_cadence_spm')::DOUBLE AS swim_stoke_cadence_spm,
        max(value) FILTER (column_name = 'flights_climbed_count')::DOUBLE AS flights_climbed_count,
        max(value) FILTER (column_name = 'elevation_ascended_m')::DOUBLE AS elevation_ascended_m,
        max(value) FILTER (column_name = 'elevation_descended_m')::DOUBLE AS elevation_descended_m
    FROM upload_csv_cells AS cell
    JOIN health_uploads USING (request_id)
    JOIN upload_schema_check USING (request_id)
    WHERE cell.data_type = 'workout' AND bad_numbers = 0
    GROUP BY ALL
)
SELECT * EXCLUDE (request_id, line_no, received_at, start_text, end_text),
    try_strptime(start_text, '%Y-%m-%d %H:%M') AS start_pst,
    try_strptime(end_text, '%Y-%m-%d %H:%M') AS end_pst,
    md5(start_text || ':00') AS workout_activity_id,
    start_text[:10] AS activity_date
FROM typed
WHERE type IS NOT NULL
    AND strftime(start_pst, '%Y-%m-%d %H:%M') = start_text AND strftime(end_pst, '%Y-%m-%d %H:%M') = end_text
QUALIFY row_number() OVER (
    PARTITION BY user_id, start_text ORDER BY received_at::DATE DESC, received_at, request_id, line_no
) = 1
