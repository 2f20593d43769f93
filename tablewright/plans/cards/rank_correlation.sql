-- Spearman's correlation of every pair of money columns.
WITH cells AS (
    SELECT cust_id, feature, x
    FROM card_holders
    UNPIVOT (x FOR feature IN (balance, purchases, cash_advance, credit_limit, payments, minimum_payments))
    QUALIFY count(*) FILTER (isfinite(x)) OVER (PARTITION BY cust_id) = 6
), ranks AS (
    SELECT cust_id, feature,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
    FROM cells
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS used_rows, nullif(corr(a.r, b.r), 'NaN') AS spearman
FROM ranks AS a JOIN ranks AS b ON a.cust_id = b.cust_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
