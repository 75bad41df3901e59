-- uses: desktop_screen_silver
SELECT *,
    row_number() OVER (PARTITION BY user_id, week_start ORDER BY seconds DESC, bundle_id)::INT AS rank,
    seconds / sum(seconds) OVER (PARTITION BY user_id, week_start) AS share
FROM (
    SELECT user_id, date_trunc('week', usage_date::DATE)::DATE AS week_start, bundle_id, app_name,
        sum(total_usage_seconds)::BIGINT AS seconds, count(DISTINCT usage_date) AS days
    FROM desktop_screen_silver
    GROUP BY ALL
)
WHERE seconds > 0
QUALIFY rank <= 5
