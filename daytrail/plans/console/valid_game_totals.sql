-- The game totals that pass validation; copy 1 of each is the one that is kept.
WITH joined AS (
    SELECT fetch_id, fetched_at, place, user_id, fetched_at::DATE AS processed_date, title_id,
        md5(processed_date || '_' || title_id) AS play_history_id,
        title.name AS title_name,
        detail.country,
        product.minimum_age AS minimum_playable_age,
        product.content_rating.name AS content_rating,
        product.is_best_selling,
        product.genres,
        CASE WHEN regexp_full_match(product.release_date,
            '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(product.release_date[:10] AS DATE) END AS game_release_date,
        product.lead_publisher_name AS publisher,
        detail.star_rating.score AS store_score,
        title.play_count,
        CASE WHEN regexp_full_match(title.first_played_date_time,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(title.first_played_date_time AS TIMESTAMPTZ) END AS first_played_date_time,
        CASE WHEN regexp_full_match(title.last_played_date_time,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(title.last_played_date_time AS TIMESTAMPTZ) END AS last_played_date_time,
        title.play_duration AS play_duration_in_seconds
    FROM (SELECT *, unnest(title_stats) AS title, generate_subscripts(title_stats, 1) AS place FROM console_fetches)
    JOIN (SELECT title_id, details[-1] AS detail, details[-1].default_product AS product FROM title_details)
        ON title_id = title.title_id
)
SELECT *, row_number() OVER (
    PARTITION BY user_id, processed_date, title_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC
) AS copy
FROM joined
WHERE game_release_date IS NOT NULL AND first_played_date_time IS NOT NULL AND last_played_date_time IS NOT NULL
