-- uses: code_events_bronze
SELECT * FROM code_events WHERE record_id IN (SELECT record_id FROM code_events_bronze)
