WITH answers AS (
    SELECT lookup_id, fetched_at::DATE AS fetch_date, repository, repo_stats.*,
        count(repository) OVER (PARTITION BY fetched_at::DATE, repository) AS copies
    FROM code_lookups
    WHERE kind = 'repository' AND http_status = 200
)
SELECT fetch_date, count(lookup_id) AS num_rows,
    num_rows - count(repository) AS null_repositories,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    count(*) FILTER (stargazers_count < 0) + count(*) FILTER (forks_count < 0)
        + count(*) FILTER (open_issues_count < 0) + count(*) FILTER (watchers_count < 0) AS negative_values,
    null_repositories + duplicate_rows + negative_values = 0 AS passed,
    CASE WHEN num_rows = 0 THEN 'empty_input' WHEN passed THEN 'passed' ELSE 'failed' END AS status
FROM (SELECT unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE AS fetch_date FROM answers)
LEFT JOIN answers USING (fetch_date)
GROUP BY fetch_date
