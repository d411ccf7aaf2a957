-- Decided label per message: latest valid records decide, disagreement gives none.
WITH records AS (
    SELECT DISTINCT msg_id, category, labeled_at, labeler FROM mail_labels
),
valid AS (
    SELECT r.msg_id, r.labeled_at, c.label, c.category AS category_name
    FROM records r
    JOIN categories c ON lower(regexp_replace(r.category, '^\s+|\s+$', '', 'g')) = c.category
    WHERE r.msg_id IN (SELECT msg_id FROM mail_files)
),
latest AS (
    SELECT msg_id, max(labeled_at) AS labeled_at, count(*) AS n_records FROM valid GROUP BY msg_id
),
at_latest AS (
    SELECT v.msg_id, min(v.label) AS lo, max(v.label) AS hi, any_value(v.category_name) AS category
    FROM valid v JOIN latest l ON v.msg_id = l.msg_id AND v.labeled_at = l.labeled_at
    GROUP BY v.msg_id
)
SELECT a.msg_id, a.hi AS label, a.category, CAST(timezone('UTC', l.labeled_at) AS TIMESTAMP) AS labeled_at,
       l.n_records::BIGINT AS n_records
FROM at_latest a JOIN latest l USING (msg_id)
WHERE a.lo = a.hi
