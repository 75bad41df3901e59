SELECT *, stars - lag(stars) OVER days AS stars_gained, forks - lag(forks) OVER days AS forks_gained,
    (fetch_date - lag(fetch_date) OVER days)::INT AS days_covered
FROM (
    SELECT repository, fetched_at::DATE AS fetch_date,
        repo_stats.stargazers_count AS stars, repo_stats.forks_count AS forks
    FROM code_lookups
    WHERE kind = 'repository' AND http_status = 200 AND repository <> '' AND stars >= 0 AND forks >= 0
    QUALIFY row_number() OVER (PARTITION BY repository, fetch_date ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
WINDOW days AS (PARTITION BY repository ORDER BY fetch_date)
