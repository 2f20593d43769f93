-- The listings that match each of five searches.
WITH listings AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price)
    FROM rental_listings
), found AS (
    SELECT 'contains' AS search_name, * FROM listings WHERE contains(listing_name, 'Garden')
    UNION ALL
    SELECT 'prefix_suffix', * FROM listings WHERE prefix(listing_name, 'Cozy') AND suffix(listing_name, 'room')
    UNION ALL
    SELECT 'listed', * FROM listings WHERE neighbourhood_group IN ('Queens', 'Brooklyn')
    UNION ALL
    SELECT 'compare', * FROM listings WHERE price > 50 AND price < 80 AND room_type <> 'Shared room'
    UNION ALL
    SELECT 'unreviewed', * FROM listings WHERE last_review IS NULL
)
SELECT search_name, listing_id, listing_name, left(listing_name, 1) AS name_start, right(listing_name, 4) AS name_end
FROM found
