-- uses: code_event_silver
SELECT * EXCLUDE (primary_key) FROM code_event_silver
