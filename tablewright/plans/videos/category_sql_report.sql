-- Categories ranked by their comments.
SELECT category_id,
       count(*) AS entries,
       sum(comments)::BIGINT AS total_comments,
       count(*) FILTER (comments > 100) AS discussed,
       count(*) FILTER (contains(title, 'dating')) AS dating_titles,
       row_number() OVER (ORDER BY sum(comments) DESC NULLS LAST, category_id NULLS LAST)::INT AS place
FROM (
    SELECT *, TRY_CAST(regexp_extract(comment_count, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS comments
    FROM trending_videos
)
GROUP BY category_id
