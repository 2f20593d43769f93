-- The population skewness of every measurement and the treatment that it calls for.
WITH cells AS (
    SELECT feature, if(isfinite(cell), cell, NULL) AS x, x - avg(x) OVER (PARTITION BY feature) AS deviation
    FROM songs UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^f[0-9]+$')))
)
SELECT feature,
       count(x) AS value_count,
       CASE WHEN min(x) < max(x) THEN avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN skewness > 1 THEN 'log' WHEN skewness < -1 THEN 'exp' ELSE 'none' END AS calls_for,
       min(x) AS min_value,
       coalesce(min(x) < 0, false) AS has_negative
FROM cells
GROUP BY feature
