-- Each GPS batch with its body as JSON, null unless that is an object.
SELECT request_id, user_id, received_at,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
FROM location_batches
