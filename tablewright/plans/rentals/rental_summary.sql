-- Exact statistics of the four whole-number columns.
SELECT measure, count(n) AS value_count, count(DISTINCT n) AS distinct_count,
       avg(n) AS mean_value, stddev_samp(n) AS stddev_value,
       min(n) AS min_value, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.75) AS p75, max(n) AS max_value
FROM (
    SELECT measure, TRY_CAST(regexp_extract(cell, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS n
    FROM rental_listings
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (price, minimum_nights, number_of_reviews, availability_365))
)
GROUP BY measure
