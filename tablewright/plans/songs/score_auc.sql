-- The area under the ROC curve of f09 for the genre 'BigRoom', from the rank sum of the positives.
SELECT count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT genre = 'BigRoom' AS positive,
           rank() OVER (ORDER BY f09) + (count(*) OVER (PARTITION BY f09) - 1) / 2 AS mean_rank
    FROM songs
    WHERE genre IS NOT NULL AND isfinite(f09)
)
