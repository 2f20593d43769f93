-- Listings with a host and at least 8 values, with their gaps filled.
WITH kept AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS price,
        TRY_CAST(regexp_extract(minimum_nights, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS minimum_nights,
        if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude
    )
    FROM rental_listings
    WHERE host_id IS NOT NULL AND list_count([
        listing_name, host_id::VARCHAR, host_name, neighbourhood_group, neighbourhood,
        if(isnan(latitude), NULL, latitude::VARCHAR), if(isnan(longitude), NULL, longitude::VARCHAR),
        room_type, price, minimum_nights, number_of_reviews, last_review, reviews_per_month, availability_365
    ]) >= 8
)
SELECT listing_id,
       coalesce(listing_name, 'No Name') AS listing_name,
       coalesce(neighbourhood, 'MISSING') AS neighbourhood,
       if(room_type IN ('Entire home', 'Private room', 'Shared room'), room_type, 'Other') AS room_type,
       coalesce(minimum_nights, 999) AS minimum_nights,
       coalesce(price, avg(price) OVER ()) AS price,
       coalesce(latitude, avg(latitude) OVER ()) AS latitude,
       coalesce(longitude, avg(longitude) OVER ()) AS longitude
FROM kept
