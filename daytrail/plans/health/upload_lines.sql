-- Each upload with the lines of its text, null unless the body is base64 of UTF-8.
SELECT request_id, user_id, received_at, data_type,
    CASE WHEN regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
        THEN regexp_split_to_array(try(decode(from_base64(body))), '\r?\n') END AS lines
FROM health_uploads
