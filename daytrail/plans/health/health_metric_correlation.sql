-- uses: health_silver
WITH cells AS (
    SELECT * FROM health_silver UNPIVOT INCLUDE NULLS (
        value FOR metric IN (COLUMNS(* EXCLUDE (user_id, date_time_pst, health_activity_id, activity_date)))
    )
)
SELECT a.metric AS metric_a, b.metric AS metric_b, count(a.value + b.value) AS readings,
    CASE WHEN readings >= 3
        AND count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
    THEN round(corr(a.value, b.value), 6) END AS correlation
FROM cells AS a
JOIN cells AS b USING (user_id, date_time_pst)
WHERE a.metric < b.metric
GROUP BY a.metric, b.metric
