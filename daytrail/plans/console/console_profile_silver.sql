SELECT fetched_at::DATE AS processed_date, profile.account_id,
    md5(processed_date || '_' || profile.account_id) AS profile_id,
    user_id,
    profile.online_id,
    profile.trophy_summary.level AS trophy_level,
    profile.trophy_summary.progress AS trophy_progress,
    profile.trophy_summary.earned_trophies.platinum AS platinum_trophies,
    profile.trophy_summary.earned_trophies.gold AS gold_trophies,
    profile.trophy_summary.earned_trophies.silver AS silver_trophies,
    profile.trophy_summary.earned_trophies.bronze AS bronze_trophies
FROM console_fetches
WHERE profile.account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY processed_date, profile.account_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
