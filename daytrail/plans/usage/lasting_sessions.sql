-- Each session of app usage that lasts some time, up to a day.
SELECT DISTINCT *
FROM usage_sessions
WHERE stream_name = '/app/usage' AND start_s BETWEEN 0 AND 4e9 AND end_s > start_s AND end_s - start_s <= 86400
