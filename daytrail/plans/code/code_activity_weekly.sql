-- uses: code_event_silver
SELECT target_repo, date_trunc('week', date)::DATE AS week_start, branch_type,
    split_part(target_repo, '/', 1) AS owner,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (event_type = 'PullRequestEvent') AS pull_requests,
    count(DISTINCT user_id) AS contributors,
    count(*) FILTER (first_push) AS commits,
    coalesce(sum(code_additions) FILTER (first_push), 0)::BIGINT AS additions,
    coalesce(sum(code_deletions) FILTER (first_push), 0)::BIGINT AS deletions
FROM (
    SELECT *, event_type = 'PushEvent' AND row_number() OVER (
        PARTITION BY event_type, target_repo, commit_sha ORDER BY created_at, event_id
    ) = 1 AS first_push
    FROM code_event_silver
)
GROUP BY ALL
