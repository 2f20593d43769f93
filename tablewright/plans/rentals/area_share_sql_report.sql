-- Reviews per neighbourhood and their share of all reviews.
WITH areas AS (
    SELECT neighbourhood_group, neighbourhood,
           sum(TRY_CAST(regexp_extract(number_of_reviews, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT))
               AS reviews
    FROM rental_listings
    GROUP BY ALL
)
SELECT neighbourhood_group, neighbourhood, reviews::BIGINT AS reviews,
       round(10000 * reviews / nullif(sum(reviews) OVER (), 0)) / 100 AS share_percent
FROM areas
