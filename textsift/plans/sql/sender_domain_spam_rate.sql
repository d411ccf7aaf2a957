-- Message volume and labeled spam share per sender domain (lower-cased part after the last '@').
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
msgs AS (
    SELECT DISTINCT ON (msg_id) msg_id, lower(regexp_extract(envelope_from, '@([^@]*)$', 1)) AS sender_domain
    FROM mail_files WHERE envelope_from LIKE '%@%'
)
SELECT m.sender_domain, count(*)::BIGINT AS n_messages, count(d.label)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE d.label = 1)::BIGINT AS n_spam,
       CASE WHEN count(d.label) > 0 THEN (count(*) FILTER (WHERE d.label = 1))::DOUBLE / count(d.label) END AS spam_share
FROM msgs m LEFT JOIN decided d USING (msg_id)
WHERE m.sender_domain <> ''
GROUP BY m.sender_domain
