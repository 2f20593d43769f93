-- The sets of traits that at least a fifth of the shoppers have.
WITH baskets AS (
    SELECT [item FOR item IN [
        'age=' || CASE WHEN age < 30 THEN 'low' WHEN age <= 55 THEN 'mid' WHEN age > 55 THEN 'high' ELSE 'other' END,
        'gender=' || gender,
        'income=' || CASE WHEN income < 40 THEN 'low' WHEN income <= 70 THEN 'mid' WHEN income > 70 THEN 'high'
                          ELSE 'other' END,
        'spending=' || CASE WHEN spending_score < 30 THEN 'low' WHEN spending_score <= 60 THEN 'mid'
                            WHEN spending_score > 60 THEN 'high' ELSE 'other' END
    ] IF item IS NOT NULL] AS basket
    FROM card_holders
), frequent AS (
    SELECT [basket[n + 1] FOR n IN range(4) IF (mask >> n) & 1 = 1] AS items, count(*) AS freq
    FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY items
    HAVING freq * 5 >= (SELECT count(*) FROM baskets)
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS item_count, freq FROM frequent
