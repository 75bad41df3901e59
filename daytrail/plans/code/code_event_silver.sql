WITH commits AS (
    SELECT record_id, user_id, event_id, event_type, repo.name AS target_repo,
        CASE WHEN regexp_full_match(created_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(created_at AS TIMESTAMPTZ) END AS happened_at,
        CASE WHEN starts_with(payload.ref, 'refs/heads/') THEN replace(payload.ref, 'refs/heads/', '')
            WHEN payload.ref <> '' THEN payload.ref
            ELSE payload.pull_request.head.ref END AS target_branch,
        unnest(CASE WHEN event_type = 'PushEvent' AND len(payload.commits) > 0 THEN [c.sha FOR c IN payload.commits]
            WHEN event_type = 'PushEvent' THEN [payload.head]
            WHEN event_type = 'PullRequestEvent' THEN [payload.pull_request.head.sha]
            ELSE [NULL] END) AS commit_sha
    FROM code_events
    WHERE event_type <> 'DeleteEvent'
), sizes AS (
    SELECT * FROM code_lookups
    WHERE kind = 'commit' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY repository, sha ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT happened_at::DATE AS date, event_id, commit_sha, user_id, happened_at AS created_at, event_type,
    target_repo, target_branch,
    CASE WHEN target_branch ILIKE '%feat%' THEN 'feature' WHEN target_branch ILIKE '%fix%' THEN 'fix'
        WHEN target_branch ILIKE '%chore%' THEN 'chore' ELSE 'other' END AS branch_type,
    coalesce(commit_stats.additions, 0) AS code_additions,
    coalesce(commit_stats.deletions, 0) AS code_deletions,
    coalesce(len(commit_files), 0) AS number_of_changed_files,
    md5(to_json([date::VARCHAR, event_id, commit_sha])::VARCHAR) AS primary_key
FROM commits
LEFT JOIN sizes ON repository = target_repo AND sha = commit_sha
WHERE (event_type <> 'PushEvent' OR commit_sha <> '')
    AND happened_at IS NOT NULL AND event_id IS NOT NULL AND target_repo IS NOT NULL
    AND code_additions >= 0 AND code_deletions >= 0
QUALIFY row_number() OVER (PARTITION BY date, event_id, commit_sha ORDER BY happened_at DESC, record_id DESC) = 1
