-- Numbers and dates in real types, with currency signs, separators and plus signs removed first.
SELECT listing_id,
       TRY_CAST(regexp_extract(
           regexp_replace(COLUMNS('^(price|minimum_nights|number_of_reviews|availability_365)$'), '[$,+]', '', 'g'),
           '^ *(-?[0-9]{1,18})([.][0-9]+)? *$', 1
       ) AS BIGINT),
       TRY_CAST(regexp_extract(last_review, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) AS last_review,
       TRY_CAST(regexp_extract(reviews_per_month, '^ *([+-]?[0-9]{1,18}([.][0-9]+)?) *$', 1) AS DOUBLE)
           AS reviews_per_month
FROM rental_listings
