-- uses: track_steps
SELECT user_id, device_id, coalesce(speed > 0.5, false) AS moving, count(*) AS pairs,
    sum(step_seconds) / 3600 AS hours, sum(earlier_level - battery_level) AS level_lost,
    level_lost / hours AS drain_per_hour
FROM track_steps
WHERE step_seconds <= 3600 AND battery_state = 'unplugged' AND earlier_state = 'unplugged'
    AND battery_level <= earlier_level
GROUP BY user_id, device_id, moving
