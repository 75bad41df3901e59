-- uses: health_daily_summary
SELECT *, coalesce(round(resting_heart_rate - baseline, 9) >= 5, false) AS elevated
FROM (
    SELECT user_id, day, resting_heart_rate, (count(*) OVER week)::INT AS baseline_days,
        CASE WHEN count(*) OVER week >= 3 THEN median(resting_heart_rate) OVER week END AS baseline
    FROM health_daily_summary
    WHERE resting_heart_rate IS NOT NULL
    WINDOW week AS (
        PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
