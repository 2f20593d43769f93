-- Mean prices and counts of private and shared rooms in chosen districts.
WITH listings AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price)
    FROM rental_listings
)
SELECT room_type,
       avg(price) FILTER (neighbourhood_group = 'Manhattan') AS manhattan_mean_price,
       avg(price) FILTER (neighbourhood_group = 'Brooklyn') AS brooklyn_mean_price,
       nullif(count(*) FILTER (neighbourhood_group = 'Queens'), 0) AS queens_listings,
       nullif(count(*) FILTER (neighbourhood_group = 'Brooklyn'), 0) AS brooklyn_listings
FROM listings
WHERE room_type IN ('Private room', 'Shared room')
GROUP BY room_type
