-- Tags that association rules lead to. Frequent sets are grown one tag at a time, in tag order.
WITH RECURSIVE tagged AS (
    SELECT DISTINCT video_id, tag
    FROM (SELECT video_id, unnest(string_split(tags, '|')) AS tag FROM trending_videos)
    WHERE tag NOT IN ('', '[none]')
), baskets AS (
    SELECT video_id, list(tag) AS tags FROM tagged GROUP BY video_id
), frequent(items, freq) AS (
    SELECT [tag], count(*) FROM tagged GROUP BY tag HAVING count(*) * 20 >= (SELECT count(*) FROM baskets)
    UNION ALL
    SELECT list_append(items, tag), count(*)
    FROM frequent JOIN baskets ON list_has_all(tags, items) JOIN tagged USING (video_id)
    WHERE tag > items[-1]
    GROUP BY items, tag
    HAVING count(*) * 20 >= (SELECT count(*) FROM baskets)
), rules AS (
    SELECT premise.items AS antecedent, consequent
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) AS whole
    JOIN frequent AS premise ON premise.items = [t FOR t IN whole.items IF t <> consequent]
    WHERE whole.freq * 10 >= premise.freq
)
SELECT video_id,
       any_value(len(tags))::INT AS tag_count,
       coalesce(string_agg(DISTINCT consequent, '|' ORDER BY consequent), '') AS recommended
FROM baskets LEFT JOIN rules ON list_has_all(tags, antecedent) AND NOT list_contains(tags, consequent)
GROUP BY video_id
