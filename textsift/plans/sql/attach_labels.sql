-- Labeled lines joined to the category table by trimmed, lower-cased class name; NULL text dropped.
WITH v AS (
    SELECT line_id, file,
           CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
    FROM class_lines
),
parsed AS (
    SELECT line_id, split_part(file, '/', 1) AS fold,
           CASE WHEN position(', ' IN value) > 0 THEN value[1:position(', ' IN value) - 1] ELSE value END AS category,
           CASE WHEN position(', ' IN value) > 0 THEN value[position(', ' IN value) + 2:] END AS text
    FROM v
)
SELECT p.line_id, p.fold, c.category, c.label, c.positive, p.text
FROM parsed p JOIN categories c ON lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) = c.category
WHERE p.text IS NOT NULL
