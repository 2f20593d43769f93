-- Priors and weights of multinomial naive Bayes with a smoothing of 0.2.
WITH totals AS (
    SELECT asd_traits AS label, feature, count(*) AS label_rows, sum(x)::BIGINT AS feature_total
    FROM (SELECT * FROM screenings WHERE asd_traits IS NOT NULL AND COLUMNS('^(a[0-9]+|age_mons|qchat_10_score)$') >= 0)
    UNPIVOT (x FOR feature IN (a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, age_mons, qchat_10_score))
    GROUP BY ALL
)
SELECT *,
       ln((label_rows + 0.2) / sum(label_rows + 0.2) OVER (PARTITION BY feature)) AS log_prior,
       ln((feature_total + 0.2) / sum(feature_total + 0.2) OVER (PARTITION BY label)) AS log_weight
FROM totals
