-- uses: location_documents
SELECT request_id, user_id,
    CASE WHEN accepted THEN 'stored' ELSE 'rejected' END AS status,
    CASE WHEN accepted THEN strftime(received_at, '%Y_%m_%d') END AS folder,
    CASE WHEN accepted THEN coalesce(json_array_length(document, '$.locations'), 0)::BIGINT END AS locations_count
FROM (
    SELECT *, document IS NOT NULL AND coalesce(json_type(document, '$.locations'), 'ARRAY') = 'ARRAY' AS accepted
    FROM location_documents
)
