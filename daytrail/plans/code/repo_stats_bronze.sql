-- uses: code_events_bronze
SELECT partition_date, active.repository, lookup_id IS NOT NULL AS found, repo_stats.*, fetched_at
FROM (SELECT DISTINCT partition_date, repository FROM code_events_bronze WHERE repository <> '') AS active
LEFT JOIN code_lookups AS answer
    ON kind = 'repository' AND http_status = 200
    AND answer.repository = active.repository AND fetched_at::DATE = partition_date + 1
QUALIFY row_number() OVER (PARTITION BY partition_date, active.repository ORDER BY fetched_at DESC, lookup_id DESC) = 1
