-- Rules between tags, with a support of at least 0.05 and a confidence of at least 0.1,
-- unless a part of the antecedent has such a rule too.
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
    SELECT premise.items,
           consequent,
           whole.freq / (SELECT count(*) FROM baskets) AS support,
           whole.freq / premise.freq AS confidence,
           confidence / (single.freq / (SELECT count(*) FROM baskets)) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) AS whole
    JOIN frequent AS premise ON premise.items = [t FOR t IN whole.items IF t <> consequent]
    JOIN frequent AS single ON single.items = [consequent]
    WHERE whole.freq * 10 >= premise.freq
)
SELECT array_to_string(items, '|') AS antecedent, consequent, support, confidence, lift
FROM rules
WHERE NOT EXISTS (
    SELECT 1 FROM rules AS part
    WHERE part.consequent = rules.consequent AND part.items <> rules.items AND list_has_all(rules.items, part.items)
)
