-- Listings and reviews per host, with the most reviewed one marked.
SELECT host_id, count(*) AS listings, sum(reviews)::BIGINT AS total_reviews,
       sum(reviews) IS NOT NULL AND row_number() OVER (ORDER BY sum(reviews) DESC NULLS LAST, host_id) = 1 AS is_top
FROM (
    SELECT host_id,
           TRY_CAST(regexp_extract(number_of_reviews, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS reviews
    FROM rental_listings
    WHERE host_id IS NOT NULL
)
GROUP BY host_id
