-- uses: artist_versions
SELECT seen_on AS run_date, artist_id, CASE WHEN start_date_scd = seen_on THEN 'opened' ELSE 'new' END AS change,
    name, genres, start_date_scd, DATE '9999-12-31' AS end_date_scd
FROM artist_versions
UNION ALL
SELECT end_date_scd, artist_id, 'closed', name, genres, start_date_scd, end_date_scd
FROM artist_versions
WHERE end_date_scd < DATE '9999-12-31'
