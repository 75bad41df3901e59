-- uses: lasting_sessions
WITH pieces AS (
    SELECT user_id, DATE '2001-01-01' + day_no AS day,
        greatest(start_s, day_no * 86400.0) AS opens, least(end_s, (day_no + 1) * 86400.0) AS closes
    FROM (SELECT *, floor(start_s / 86400)::INT + unnest([0, 1]) AS day_no FROM lasting_sessions)
    WHERE opens < closes
), marked AS (
    SELECT *, opens > max(closes) OVER (
        PARTITION BY user_id, day ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_pause
    FROM pieces
), merged AS (
    SELECT user_id, day, sum(closes - opens) AS logged, max(closes) - min(opens) AS length
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id, day ORDER BY opens) AS stretch FROM marked
    )
    GROUP BY user_id, day, stretch
)
SELECT user_id, day, sum(logged) AS logged_seconds, sum(length) AS active_seconds, count(*) AS stretches,
    max(length) AS longest_seconds
FROM merged
GROUP BY ALL
