-- Labeled spam share per UTC month of receipt.
WITH records AS (
    SELECT DISTINCT msg_id, category, labeled_at, labeler FROM mail_labels
),
valid AS (
    SELECT r.msg_id, r.labeled_at, c.label
    FROM records r
    JOIN categories c ON lower(regexp_replace(r.category, '^\s+|\s+$', '', 'g')) = c.category
),
latest AS (SELECT msg_id, max(labeled_at) AS labeled_at FROM valid GROUP BY msg_id),
decided AS (
    SELECT v.msg_id, max(v.label) AS label
    FROM valid v JOIN latest l ON v.msg_id = l.msg_id AND v.labeled_at = l.labeled_at
    GROUP BY v.msg_id HAVING min(v.label) = max(v.label)
),
msgs AS (SELECT DISTINCT ON (msg_id) msg_id, received_at FROM mail_files)
SELECT CAST(date_trunc('month', timezone('UTC', m.received_at)) AS TIMESTAMP) AS receive_month,
       count(*)::BIGINT AS n_labeled, count(*) FILTER (WHERE d.label = 1)::BIGINT AS n_spam,
       (count(*) FILTER (WHERE d.label = 1))::DOUBLE / count(*) AS spam_share
FROM msgs m JOIN decided d USING (msg_id)
WHERE m.received_at IS NOT NULL
GROUP BY 1
