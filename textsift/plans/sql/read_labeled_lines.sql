-- 'category, text' lines split once at the first ', ' (no CSV rules); one trailing CR dropped first.
WITH v AS (
    SELECT line_id, file,
           CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
    FROM class_lines
)
SELECT line_id, split_part(file, '/', 1) AS fold,
       CASE WHEN position(', ' IN value) > 0 THEN value[1:position(', ' IN value) - 1] ELSE value END AS category,
       CASE WHEN position(', ' IN value) > 0 THEN value[position(', ' IN value) + 2:] END AS text
FROM v
