-- Listings with the common spellings within four edits of their neighbourhood.
WITH spellings AS (
    SELECT neighbourhood, count(*) * 1000 >= sum(count(*)) OVER () AS is_common
    FROM rental_listings
    WHERE neighbourhood IS NOT NULL
    GROUP BY neighbourhood
), alphabet AS (
    SELECT list(DISTINCT symbol) AS symbols
    FROM (SELECT unnest(regexp_extract_all(neighbourhood, '(?s).')) AS symbol FROM spellings)
), coded AS (
    -- DuckDB counts edits in bytes, so every character is first given a one-byte stand-in.
    SELECT spellings.*, coalesce(array_to_string(
        [chr(list_position(symbols, symbol)) FOR symbol IN regexp_extract_all(neighbourhood, '(?s).')], ''
    ), '') AS code
    FROM spellings, alphabet
), matches AS (
    SELECT typed.neighbourhood, entry.neighbourhood AS matched_name, levenshtein(typed.code, entry.code)::INT AS edits
    FROM coded AS typed JOIN coded AS entry ON entry.is_common AND levenshtein(typed.code, entry.code) <= 4
)
SELECT listing_id, neighbourhood, matched_name, edits FROM rental_listings LEFT JOIN matches USING (neighbourhood)
