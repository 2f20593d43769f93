-- Covariance and correlation of every pair of inputs.
WITH cells AS (
    SELECT mix_id, feature, x
    FROM (SELECT * REPLACE (age::DOUBLE AS age) FROM concrete_mixes)
    UNPIVOT (x FOR feature IN (cement, slag, flyash, water, superplasticizer, coarseaggregate, fineaggregate, age))
    QUALIFY count(*) FILTER (isfinite(x)) OVER (PARTITION BY mix_id) = 8
)
SELECT a.feature AS feature_a,
       b.feature AS feature_b,
       covar_pop(a.x, b.x) AS covar_population,
       covar_samp(a.x, b.x) AS covar_sample,
       nullif(corr(a.x, b.x), 'NaN') AS pearson,
       CASE WHEN abs(pearson) < 0.2 THEN 'very weak'
            WHEN abs(pearson) < 0.4 THEN 'weak'
            WHEN abs(pearson) < 0.6 THEN 'moderate'
            WHEN abs(pearson) < 0.8 THEN 'strong'
            WHEN pearson IS NOT NULL THEN 'very strong'
       END AS strength
FROM cells AS a JOIN cells AS b ON a.mix_id = b.mix_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
