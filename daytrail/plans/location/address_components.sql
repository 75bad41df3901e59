SELECT geohash, formatted_address, place_id,
    country_part.long_name AS country,
    state_part.long_name AS state,
    county_part.long_name AS county,
    city_part.long_name AS city,
    postal_code_part.long_name AS postal_code,
    country_part.short_name AS country_short,
    state_part.short_name AS state_short,
    county_part.short_name AS county_short,
    city_part.short_name AS city_short,
    postal_code_part.short_name AS postal_code_short
FROM (
    SELECT *,
        [c FOR c IN address_components IF list_contains(c.types, 'country')][-1] AS country_part,
        [c FOR c IN address_components IF list_contains(c.types, 'administrative_area_level_1')][-1] AS state_part,
        [c FOR c IN address_components IF list_contains(c.types, 'administrative_area_level_2')][-1] AS county_part,
        [c FOR c IN address_components IF list_contains(c.types, 'locality')][-1] AS city_part,
        [c FOR c IN address_components IF list_contains(c.types, 'postal_code')][-1] AS postal_code_part
    FROM (SELECT geohash, geocoding_data.* FROM geocode_cache)
)
