SELECT fetch_date, count(record_id) AS num_rows,
    num_rows - count(event_id) AS null_ids,
    num_rows - count(event_type) AS null_types,
    num_rows - count(created_at) AS null_times,
    null_ids + null_types + null_times = 0 AS passed,
    CASE WHEN num_rows = 0 THEN 'empty_input' WHEN passed THEN 'passed' ELSE 'failed' END AS status
FROM (
    SELECT unnest(generate_series(min(fetched_at::DATE), max(fetched_at::DATE), INTERVAL 1 DAY))::DATE AS fetch_date
    FROM code_events
)
LEFT JOIN code_events ON fetched_at::DATE = fetch_date
GROUP BY fetch_date
