-- The price range of every neighbourhood in two districts.
WITH listings AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price)
    FROM rental_listings
)
SELECT neighbourhood,
       min(price) FILTER (neighbourhood_group = 'Queens') AS queens_min_price,
       max(price) FILTER (neighbourhood_group = 'Queens') AS queens_max_price,
       min(price) FILTER (neighbourhood_group = 'Brooklyn') AS brooklyn_min_price,
       max(price) FILTER (neighbourhood_group = 'Brooklyn') AS brooklyn_max_price
FROM listings
GROUP BY neighbourhood
