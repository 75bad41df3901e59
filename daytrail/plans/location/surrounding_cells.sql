-- For each distinct point and precision, the geohash of its own cell (rank 0) and of the eight around it.
-- uses: location_features
WITH placed AS (
    SELECT latitude, longitude, chars, rank, y_bits, x_bits,
        least(floor((latitude + 90) / 180 * (1 << y_bits)), (1 << y_bits) - 1)::BIGINT + north AS y,
        (least(floor((longitude + 180) / 360 * (1 << x_bits)), (1 << x_bits) - 1)::BIGINT + east + (1 << x_bits))
            % (1 << x_bits) AS x
    FROM (SELECT DISTINCT latitude, longitude FROM location_features),
        (VALUES (6, 15, 15), (7, 17, 18)) AS grids(chars, y_bits, x_bits),
        (VALUES (0, 0, 0), (1, 1, 0), (2, -1, 0), (3, 0, 1), (4, 0, -1), (5, 1, 1), (6, 1, -1), (7, -1, 1), (8, -1, -1))
            AS steps(rank, north, east)
), interleaved AS (
    SELECT *, (
        list_sum([((x >> (x_bits - 1 - i)) & 1) << (5 * chars - 1 - 2 * i) FOR i IN range(x_bits)])
        + list_sum([((y >> (y_bits - 1 - i)) & 1) << (5 * chars - 2 - 2 * i) FOR i IN range(y_bits)])
    )::BIGINT AS code
    FROM placed
    WHERE y >= 0 AND y < (1 << y_bits)
)
SELECT latitude, longitude, chars, rank,
    array_to_string(
        ['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> (5 * (chars - 1 - i))) & 31) + 1] FOR i IN range(chars)], ''
    ) AS geohash
FROM interleaved
