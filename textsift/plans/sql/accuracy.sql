-- Share of correct verdicts per filter.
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
ranked AS (
    SELECT msg_id, filter_name, verdict,
           row_number() OVER (PARTITION BY msg_id, filter_name ORDER BY checked_at DESC, verdict_id DESC) AS rn
    FROM filter_verdicts
),
pairs AS (
    SELECT r.msg_id, r.filter_name, d.label, r.verdict AS prediction
    FROM ranked r LEFT JOIN decided d USING (msg_id)
    WHERE r.rn = 1
),
counts AS (
    SELECT filter_name,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND (prediction = 1 OR prediction IS NULL)) AS fp,
           count(*) FILTER (WHERE label = 1 AND (prediction = 0 OR prediction IS NULL)) AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label IS NOT NULL) AS n
    FROM pairs GROUP BY filter_name
)
SELECT filter_name, CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n END AS accuracy FROM counts
