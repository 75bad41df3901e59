-- uses: upload_headers, upload_csv_cells
WITH declared(data_type, texts, metrics) AS (
    VALUES ('health', ['date_time_pst'], [
        'active_energy_kcal', 'apple_exercise_time_min', 'apple_move_time_min', 'apple_stand_hour_hours',
        'apple_stand_time_min', 'body_temperature_f', 'breathing_disturbances_count',
        'environmental_audio_exposure_dbaspl', 'flights_climbed_count', 'headphone_audio_exposure_dbaspl',
        'heart_rate_min_bpm', 'heart_rate_max_bpm', 'heart_rate_avg_bpm', 'heart_rate_variability_ms',
        'number_of_times_fallen_falls', 'physical_effort_met', 'respiratory_rate_count_min',
        'resting_energy_kcal', 'resting_heart_rate_bpm', 'running_power_watts', 'running_speed_mi_hr',
        'step_count_steps', 'walking_speed_mi_hr', 'walking_step_length_in'
    ]), ('workout', ['type', 'start_pst', 'end_pst', 'duration'], [
        'total_energy_kcal', 'active_energy_kcal', 'max_heart_rate_bpm', 'avg_heart_rate_bpm', 'distance_km',
        'avg_speed_km_hr', 'step_count_count', 'step_cadence_spm', 'swimming_stroke_count_count',
        'swim_stoke_cadence_spm', 'flights_climbed_count', 'elevation_ascended_m', 'elevation_descended_m'
    ])
), bad AS (
    SELECT request_id, count(*) AS cells
    FROM upload_csv_cells
    JOIN declared USING (data_type)
    WHERE list_contains(metrics, column_name) AND NOT regexp_full_match(value, '[+-]?\d+(\.\d+)?')
    GROUP BY ALL
)
SELECT *, missing_columns = [] AND bad_numbers = 0 AS passes_lenient,
    passes_lenient AND unknown_columns = [] AS passes_strict
FROM (
    SELECT request_id, data_type,
        list_sort([name FOR name IN texts || metrics IF NOT list_contains(names, name)]) AS missing_columns,
        list_sort([name FOR name IN names IF NOT list_contains(texts || metrics || [''], name)]) AS unknown_columns,
        coalesce(cells, 0) AS bad_numbers
    FROM (SELECT request_id, data_type, list(DISTINCT column_name) AS names FROM upload_headers GROUP BY ALL)
    JOIN declared USING (data_type)
    LEFT JOIN bad USING (request_id)
)
