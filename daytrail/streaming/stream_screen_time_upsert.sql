-- uses: phone_screen_silver, desktop_screen_silver
SELECT device_type, user_id, device_id, usage_date, bundle_id, id, total_usage_seconds, updated_at
FROM (SELECT * FROM phone_screen_silver UNION ALL BY NAME SELECT * FROM desktop_screen_silver)
