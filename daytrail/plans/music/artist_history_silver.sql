-- uses: artist_versions
SELECT artist_id, start_date_scd, end_date_scd, name, genres FROM artist_versions
