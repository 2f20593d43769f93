-- Complete questionnaires with categories indexed, skew treated and all inputs scaled to 0..1.
WITH complete AS (
    SELECT * FROM screenings WHERE COLUMNS(*) IS NOT NULL
), indexed AS (
    SELECT case_no, name, dense_rank() OVER (PARTITION BY name ORDER BY uses DESC, category) - 1 AS x
    FROM (
        SELECT *, count(*) OVER (PARTITION BY name, category) AS uses
        FROM complete
        UNPIVOT (category FOR name IN (sex, ethnicity, jaundice, family_mem_with_asd, who_completed, asd_traits))
    )
), numbers AS (
    SELECT case_no, name, x, x - avg(x) OVER (PARTITION BY name) AS deviation
    FROM complete UNPIVOT (x FOR name IN (a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, age_mons, qchat_10_score))
), shapes AS (
    SELECT name, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high,
           avg(deviation ^ 3) / nullif(avg(deviation ^ 2), 0) ^ 1.5 AS skew
    FROM numbers
    GROUP BY name
), treated AS (
    SELECT case_no, name,
           CASE WHEN skew > 1 AND low > -1 THEN ln(least(greatest(x, low), high) + 1)
                WHEN skew < -1 AND high < 709.78 THEN exp(least(greatest(x, low), high))
                ELSE x
           END AS x
    FROM numbers JOIN shapes USING (name)
    UNION ALL
    SELECT * FROM indexed
), scaled AS (
    SELECT case_no, name,
           CASE WHEN name = 'asd_traits' THEN x
                ELSE coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0.5)
           END AS x
    FROM treated
    WINDOW w AS (PARTITION BY name)
)
SELECT case_no, asd_traits::INT AS label, * EXCLUDE (case_no, asd_traits)
FROM scaled PIVOT (max(x) FOR name IN (
    asd_traits, a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, age_mons, qchat_10_score,
    sex, ethnicity, jaundice, family_mem_with_asd, who_completed
))
