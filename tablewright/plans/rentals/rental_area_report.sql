-- Listings, hosts and prices per neighbourhood.
WITH listings AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price)
    FROM rental_listings
)
SELECT neighbourhood_group, neighbourhood, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price, stddev_samp(price) AS stddev_price
FROM listings
GROUP BY ALL
