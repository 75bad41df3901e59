-- Every element of every readable GPS batch.
-- uses: location_documents
SELECT request_id, (place - 1)::INT AS position, user_id, received_at, feature -> '$.properties' AS p,
    CASE WHEN json_type(feature, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (feature ->> '$.geometry.coordinates[1]')::DOUBLE END AS latitude,
    CASE WHEN json_type(feature, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (feature ->> '$.geometry.coordinates[0]')::DOUBLE END AS longitude
FROM (
    SELECT request_id, user_id, received_at, unnest(features) AS feature, generate_subscripts(features, 1) AS place
    FROM (SELECT *, json_extract(document, '$.locations[*]') AS features FROM location_documents)
)
