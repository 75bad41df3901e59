-- The line of an upload that is kept for each user and time.
-- uses: upload_csv_cells, upload_schema_check
WITH typed AS (
    SELECT request_id, line_no, received_at, cell.user_id,
        max(value) FILTER (column_name = 'date_time_pst') AS time_text,
        max(value) FILTER (column_name = 'active_energy_kcal')::DOUBLE AS active_energy_kcal,
        max(value) FILTER (column_name = 'apple_exercise_time_min')::DOUBLE AS apple_exercise_time_min,
        max(value) FILTER (column_name = 'apple_move_time_min')::DOUBLE AS apple_move_time_min,
        max(value) FILTER (column_name = 'apple_stand_hour_hours')::DOUBLE AS apple_stand_hour_hours,
        max(value) FILTER (column_name = 'apple_stand_time_min')::DOUBLE AS apple_stand_time_min,
        max(value) FILTER (column_name = 'body_temperature_f')::DOUBLE AS body_temperature_f,
        max(value) FILTER (column_name = 'breathing_disturbances_count')::DOUBLE AS breathing_disturbances_count,
        max(value) FILTER (column_name = 'environmental_audio_exposure_dbaspl')::DOUBLE
            AS environmental_audio_exposure_dbaspl,
        max(value) FILTER (column_name = 'flights_climbed_count')::DOUBLE AS flights_climbed_count,
        max(value) FILTER (column_name = 'headphone_audio_exposure_dbaspl')::DOUBLE
            AS headphone_audio_exposure_dbaspl,
        max(value) FILTER (column_name = 'heart_rate_min_bpm')::DOUBLE AS heart_rate_min_bpm,
        max(value) FILTER (column_name = 'heart_rate_max_bpm')::DOUBLE AS heart_rate_max_bpm,
        max(value) FILTER (column_name = 'heart_rate_avg_bpm')::DOUBLE AS heart_rate_avg_bpm,
        max(value) FILTER (column_name = 'heart_rate_variability_ms')::DOUBLE AS heart_rate_variability_ms,
        max(value) FILTER (column_name = 'number_of_times_fallen_falls')::DOUBLE AS number_of_times_fallen_falls,
        max(value) FILTER (column_name = 'physical_effort_met')::DOUBLE AS physical_effort_met,
        max(value) FILTER (column_name = 'respiratory_rate_count_min')::DOUBLE AS respiratory_rate_count_min,
        max(value) FILTER (column_name = 'resting_energy_kcal')::DOUBLE AS resting_energy_kcal,
        max(value) FILTER (column_name = 'resting_heart_rate_bpm')::DOUBLE AS resting_heart_rate_bpm,
        max(value) FILTER (column_name = 'running_power_watts')::DOUBLE AS running_power_watts,
        max(value) FILTER (column_name = 'running_speed_mi_hr')::DOUBLE AS running_speed_mi_hr,
        max(value) FILTER (column_name = 'step_count_steps')::DOUBLE AS step_count_steps,
        max(value) FILTER (column_name = 'walking_speed_mi_hr')::DOUBLE AS walking_speed_mi_hr,
        max(value) FILTER (column_name = 'walking_step_length_in')::DOUBLE AS walking_step_length_in
    FROM upload_csv_cells AS cell
    JOIN health_uploads USING (request_id)
    JOIN upload_schema_check USING (request_id)
    WHERE cell.data_type = 'health' AND bad_numbers = 0
    GROUP BY ALL
)
SELECT * EXCLUDE (time_text), try_cast(time_text AS TIMESTAMP) AS date_time_pst,
    md5(time_text) AS health_activity_id, time_text[:10] AS activity_date
FROM typed
WHERE strftime(date_time_pst, '%Y-%m-%d %H:%M:%S') = time_text
QUALIFY row_number() OVER (
    PARTITION BY user_id, time_text ORDER BY received_at::DATE DESC, received_at, request_id, line_no
) = 1
