-- Descriptions as words, with and without stop words.
WITH stop AS (
    -- The default English stop words that have no apostrophe.
    SELECT regexp_extract_all('
        a about above after again against all am an and any are as at be because been before being below between
        both but by can cannot could did do does doing don down during each few for from further had has have having
        he her here hers herself him himself his how i if in into is it its itself just me more most my myself no
        nor not now of off on once only or other ought our ours ourselves out over own s same she should so some
        such t than that the their theirs them themselves then there these they this those through to too under
        until up very was we were what when where which while who whom why will with would you your yours yourself
        yourselves
    ', '[a-z]+') AS words
), texts AS (
    SELECT job_id,
           [lower(token) FOR token IN regexp_extract_all(description, '[A-Za-z]+')] AS tokens,
           [token FOR token IN tokens IF NOT list_contains(stop.words, token)] AS kept
    FROM job_postings, stop
    WHERE description IS NOT NULL
)
SELECT job_id,
       coalesce(array_to_string(tokens, ' '), '') AS normalized,
       coalesce(array_to_string(kept, ' '), '') AS filtered,
       len(tokens)::INT AS token_count,
       len(kept)::INT AS kept_count
FROM texts
