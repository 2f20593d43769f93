SELECT video_id,
       trending_date,
       list_has_any(listed, ['dating', 'marriage']) AS watched,
       array_to_string(list_resize(listed, greatest(len(listed), 10), '[none]'), '|') AS tag_slots,
       ltrim(title, ' ') AS left_trimmed,
       rtrim(title, ' ') AS right_trimmed
FROM (
    SELECT *, [tag FOR tag IN string_split(coalesce(tags, ''), '|') IF tag NOT IN ('', '[none]')] AS listed
    FROM trending_videos
)
