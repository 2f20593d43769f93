-- The least and greatest element of every embedding, and the position of the greatest.
SELECT vec_id,
       len(embedding)::INT AS element_count,
       list_min(usable)::DOUBLE AS min_value,
       list_max(usable)::DOUBLE AS max_value,
       CASE WHEN len(usable) > 0 THEN list_position(embedding, list_max(usable)) - 1 END::INT AS max_index
FROM (SELECT *, [x FOR x IN embedding IF NOT isnan(x)] AS usable FROM embeddings)
