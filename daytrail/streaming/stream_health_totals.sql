-- uses: health_daily_summary
SELECT user_id, day, readings, steps, active_kcal, max_heart_rate FROM health_daily_summary
