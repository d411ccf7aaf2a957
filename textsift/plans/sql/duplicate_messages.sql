-- Groups of two or more distinct non-empty messages with byte-identical content.
WITH msgs AS (SELECT DISTINCT ON (msg_id) msg_id, split, content FROM mail_files WHERE length > 0)
SELECT min(msg_id) AS first_msg_id, count(*)::BIGINT AS n_messages, list(msg_id ORDER BY msg_id) AS msg_ids,
       count(*) FILTER (WHERE split = 'TRAIN')::BIGINT AS n_train, count(*) FILTER (WHERE split = 'TEST')::BIGINT AS n_test
FROM msgs GROUP BY content HAVING count(*) >= 2
