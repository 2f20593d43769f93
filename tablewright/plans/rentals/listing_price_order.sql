-- The place of every listing by district, falling price and id.
WITH listings AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price)
    FROM rental_listings
)
SELECT listing_id, neighbourhood_group, price,
       row_number() OVER (ORDER BY neighbourhood_group NULLS FIRST, price DESC NULLS LAST, listing_id) AS place
FROM listings
