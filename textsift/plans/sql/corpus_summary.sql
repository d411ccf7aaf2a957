-- Per split: files, distinct messages, empty messages, bytes, labeled and spam messages.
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
msgs AS (SELECT DISTINCT ON (msg_id) msg_id, split, length FROM mail_files),
files AS (SELECT split, count(*) AS n_files FROM mail_files GROUP BY split)
SELECT f.split, f.n_files::BIGINT AS n_files,
       count(m.msg_id)::BIGINT AS n_messages,
       count(*) FILTER (WHERE m.length = 0)::BIGINT AS n_empty,
       coalesce(sum(m.length), 0)::BIGINT AS total_bytes,
       count(d.label)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE d.label = 1)::BIGINT AS n_spam
FROM files f LEFT JOIN msgs m ON m.split = f.split LEFT JOIN decided d ON d.msg_id = m.msg_id
GROUP BY f.split, f.n_files
