-- The listings that each policy for incomplete rows would drop.
WITH listings AS (
    SELECT list_count([
               listing_name, host_id::VARCHAR, host_name, neighbourhood_group, neighbourhood,
               if(isnan(latitude), NULL, latitude::VARCHAR), if(isnan(longitude), NULL, longitude::VARCHAR),
               room_type, price, minimum_nights, number_of_reviews, last_review, reviews_per_month, availability_365
           ]) AS present,
           price IS NULL OR latitude IS NULL OR isnan(latitude) AS lacks_subset
    FROM rental_listings
), totals AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (present < 14) AS "any",
           count(*) FILTER (present = 0) AS "all",
           count(*) FILTER (present < 8) AS at_least_8,
           count(*) FILTER (present < 12) AS at_least_12,
           count(*) FILTER (lacks_subset) AS subset
    FROM listings
)
SELECT policy, total_rows, dropped_rows, 100 * dropped_rows / nullif(total_rows, 0) AS dropped_percent
FROM totals UNPIVOT (dropped_rows FOR policy IN (COLUMNS(* EXCLUDE (total_rows))))
