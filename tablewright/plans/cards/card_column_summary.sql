-- Moments and extremes of the finite values of every numeric column.
WITH cells AS (
    SELECT feature, if(isfinite(cell), cell, NULL) AS x, x - avg(x) OVER (PARTITION BY feature) AS deviation
    FROM (SELECT COLUMNS(* EXCLUDE (cust_id, gender))::DOUBLE FROM card_holders)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
)
SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value,
       CASE WHEN min(x) < max(x) THEN avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 END AS skewness
FROM cells
GROUP BY feature
