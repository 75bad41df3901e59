SELECT processed_date, title_id, detail IS NOT NULL AS found, detail.country,
    detail.default_product.lead_publisher_name AS publisher, detail.default_product.release_date,
    detail.star_rating.score AS store_score
FROM (SELECT DISTINCT fetched_at::DATE AS processed_date, unnest(title_stats).title_id AS title_id FROM console_fetches)
LEFT JOIN (SELECT title_id, details[-1] AS detail FROM title_details) USING (title_id)
WHERE title_id IS NOT NULL
