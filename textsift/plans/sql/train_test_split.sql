-- Fold of each TRAIN message: md5('42:' || msg_id), first 8 hex digits, modulo 100, below 70 trains.
WITH ids AS (SELECT DISTINCT msg_id FROM mail_files WHERE split = 'TRAIN'),
b AS (SELECT msg_id, (('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::UBIGINT % 100)::BIGINT AS bucket FROM ids)
SELECT msg_id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS fold FROM b
