-- uses: artist_history_silver
SELECT * FROM artist_history_silver
