-- Messages whose distinct valid label records carry both labels, with the decided label.
WITH records AS (
    SELECT DISTINCT msg_id, category, labeled_at, labeler FROM mail_labels
),
valid AS (
    SELECT r.msg_id, r.labeled_at, c.label
    FROM records r
    JOIN categories c ON lower(regexp_replace(r.category, '^\s+|\s+$', '', 'g')) = c.category
    WHERE r.msg_id IN (SELECT msg_id FROM mail_files)
),
per_msg AS (
    SELECT msg_id,
           count(*) FILTER (WHERE label = 1) AS n_spam,
           count(*) FILTER (WHERE label = 0) AS n_ham,
           max(labeled_at) AS latest
    FROM valid GROUP BY msg_id
),
decided AS (
    SELECT v.msg_id, CASE WHEN min(v.label) = max(v.label) THEN max(v.label) END AS decided_label
    FROM valid v JOIN per_msg p ON v.msg_id = p.msg_id AND v.labeled_at = p.latest
    GROUP BY v.msg_id
)
SELECT p.msg_id, p.n_spam::BIGINT AS n_spam, p.n_ham::BIGINT AS n_ham, d.decided_label
FROM per_msg p JOIN decided d USING (msg_id)
WHERE p.n_spam > 0 AND p.n_ham > 0
