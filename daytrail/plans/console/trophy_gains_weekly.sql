-- uses: console_profile_silver
WITH snapshots AS (
    SELECT account_id, processed_date, trophy_level AS level,
        platinum_trophies + gold_trophies + silver_trophies + bronze_trophies AS trophies
    FROM console_profile_silver
    WHERE level IS NOT NULL AND trophies IS NOT NULL
), steps AS (
    SELECT *, level - lag(level, 1, level) OVER days AS level_step,
        trophies - lag(trophies, 1, trophies) OVER days AS trophy_step
    FROM snapshots
    WINDOW days AS (PARTITION BY account_id ORDER BY processed_date)
)
SELECT account_id, date_trunc('week', processed_date)::DATE AS week_start, count(*) AS snapshots,
    arg_max(level, processed_date) AS trophy_level, arg_max(trophies, processed_date) AS total_trophies,
    sum(level_step)::BIGINT AS levels_gained, sum(trophy_step)::BIGINT AS trophies_gained
FROM steps
GROUP BY ALL
