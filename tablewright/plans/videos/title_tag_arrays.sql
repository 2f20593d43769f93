-- The words of each title compared with its tags.
WITH lists AS (
    SELECT video_id,
           [w FOR w IN string_split(title, ' ') IF w <> ''] AS words,
           [t FOR t IN string_split(tags, '|') IF t NOT IN ('', '[none]')] AS tag_list,
           list_sort(list_distinct(words)) AS sorted
    FROM trending_videos
    WHERE title IS NOT NULL AND tags IS NOT NULL
)
SELECT video_id,
       len(words)::INT AS word_count,
       coalesce(array_to_string(words[2:3], '|'), '') AS next_two,
       coalesce(array_to_string([w FOR w IN sorted IF w <> 'we'], '|'), '') AS kept_words,
       coalesce(array_to_string([w FOR w IN sorted IF list_contains(tag_list, w)], '|'), '') AS shared,
       coalesce(array_to_string([w FOR w IN sorted IF NOT list_contains(tag_list, w)], '|'), '') AS untagged,
       list_unique(words || tag_list)::INT AS all_terms,
       coalesce(list_position(words, tag_list[1]), 0)::INT AS first_tag_at
FROM lists
